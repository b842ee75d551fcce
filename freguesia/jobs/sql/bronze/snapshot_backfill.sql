WITH delivered AS (SELECT ingest_date AS as_of, * FROM $validated_rows)
SELECT as_of AS ingest_date, cluster_rfv_total, count(DISTINCT id_pessoa) AS n_customers,
       count(*) AS n_cube_rows, sum(frequencia_prod)::BIGINT AS n_purchases,
       sum(valor_total_prod)::DECIMAL(28, 2) AS purchase_value
FROM $cubes_from_files
GROUP BY ALL
