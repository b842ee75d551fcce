WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY id_pessoa ORDER BY day) AS gap
    FROM (SELECT DISTINCT id_pessoa, day FROM $traceable_purchases)
)
SELECT id_pessoa, count(*) AS n_days, median(gap) AS median_gap_days, max(gap)::INT AS max_gap_days,
       (DATE '2024-02-01' - max(day))::INT AS recency_days, recency_days > 2 * median_gap_days AS is_overdue
FROM gaps
GROUP BY id_pessoa
HAVING count(*) > 1
