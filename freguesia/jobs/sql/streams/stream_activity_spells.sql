WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY id_pessoa ORDER BY day) AS gap FROM $traceable_purchases
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY id_pessoa ORDER BY day) AS spell_no FROM gaps
)
SELECT id_pessoa, min(day) AS first_date, max(day) AS last_date, count(*) AS n_purchases,
       sum(amount)::DECIMAL(28, 2) AS purchase_value
FROM numbered
GROUP BY id_pessoa, spell_no
