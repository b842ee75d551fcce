WITH sums AS (
    SELECT id_pessoa, month_start, sum(amount) AS value,
           month_start = min(month_start) OVER (PARTITION BY id_pessoa) AS is_first
    FROM $traceable_purchases
    GROUP BY id_pessoa, month_start
), shifted AS (SELECT id_pessoa, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, value AS earlier FROM sums)
SELECT month_start,
       coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS previous_value,
       coalesce(sum(value) FILTER (is_first), 0)::DECIMAL(28, 2) AS new_value,
       coalesce(sum(value) FILTER (NOT is_first AND earlier IS NULL), 0)::DECIMAL(28, 2) AS returned_value,
       coalesce(sum(value - earlier) FILTER (value > earlier), 0)::DECIMAL(28, 2) AS growth_value,
       coalesce(sum(earlier - value) FILTER (value < earlier), 0)::DECIMAL(28, 2) AS shrink_value,
       coalesce(sum(earlier) FILTER (value IS NULL), 0)::DECIMAL(28, 2) AS lost_value,
       coalesce(sum(value), 0)::DECIMAL(28, 2) AS current_value,
       count(*) FILTER (is_first) AS n_new,
       count(*) FILTER (NOT is_first AND earlier IS NULL) AS n_returned,
       count(value + earlier) AS n_kept,
       count(*) FILTER (value IS NULL) AS n_lost
FROM sums FULL JOIN shifted USING (id_pessoa, month_start)
GROUP BY month_start
