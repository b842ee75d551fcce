SELECT id_pessoa, data_alteracao_nivel AS change_date, arg_max(nivel_cliente, ingest_date) AS tier
FROM $loadable_customers
WHERE nivel_cliente IS NOT NULL AND data_alteracao_nivel IS NOT NULL
GROUP BY ALL
