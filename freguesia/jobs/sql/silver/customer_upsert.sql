SELECT id_pessoa, cidade, nivel_cliente, data_alteracao_nivel,
       min(ingest_date) OVER (PARTITION BY id_pessoa) AS first_seen, ingest_date AS last_seen, is_newest AS in_latest
FROM $loadable_customers
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY id_pessoa)
