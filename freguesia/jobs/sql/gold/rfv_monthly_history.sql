WITH starts AS (
    SELECT unnest(generate_series(DATE '2023-02-01', DATE '2024-02-01', INTERVAL 1 MONTH))::DATE AS ref_date
), measures AS (
    SELECT id_pessoa, ref_date, (ref_date - max(day))::INT AS recency, count(*) AS frequency,
           sum(amount)::DECIMAL(28, 2) AS value
    FROM $traceable_purchases JOIN starts ON day < ref_date
    GROUP BY id_pessoa, ref_date
)
SELECT id_pessoa, ref_date, recency AS recency_days, frequency AS n_purchases, value AS purchase_value,
       rfv AS rfv_score, segment AS cluster_rfv
FROM $scored_measures
