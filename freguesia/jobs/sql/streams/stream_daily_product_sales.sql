SELECT day AS data_transacao, product_group,
       count(*) FILTER (ingest_date - day <= 7) AS n_on_time,
       coalesce(sum(amount) FILTER (ingest_date - day <= 7), 0)::DECIMAL(28, 2) AS on_time_value,
       count(*) FILTER (ingest_date - day > 7) AS n_late,
       coalesce(sum(amount) FILTER (ingest_date - day > 7), 0)::DECIMAL(28, 2) AS late_value
FROM $purchases
WHERE day IS NOT NULL
GROUP BY ALL
