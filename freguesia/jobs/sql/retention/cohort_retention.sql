WITH members AS (
    SELECT *, min(month_start) OVER (PARTITION BY id_pessoa, produto) AS cohort_month
    FROM $traceable_purchases
    WHERE is_vale OR is_recarga
), sizes AS (SELECT produto, cohort_month, count(DISTINCT id_pessoa) AS cohort_size FROM members GROUP BY ALL)
SELECT produto, cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT id_pessoa) AS n_active, n_active / cohort_size AS retention,
       sum(amount)::DECIMAL(28, 2) AS purchase_value
FROM members JOIN sizes USING (produto, cohort_month)
GROUP BY produto, cohort_month, month_start, cohort_size
