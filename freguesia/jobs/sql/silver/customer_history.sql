WITH days AS (
    SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS day_no
    FROM (SELECT DISTINCT ingest_date FROM raw_clientes)
), islands AS (
    SELECT *, day_no - row_number() OVER (
               PARTITION BY id_pessoa, cidade, nivel_cliente, data_alteracao_nivel ORDER BY day_no) AS island
    FROM $loadable_customers JOIN days USING (ingest_date)
), runs AS (
    SELECT id_pessoa, cidade, nivel_cliente, data_alteracao_nivel, island, min(ingest_date) AS valid_from,
           max(day_no) + 1 AS day_no
    FROM islands
    GROUP BY ALL
)
SELECT id_pessoa, row_number() OVER (PARTITION BY id_pessoa ORDER BY valid_from)::INT AS version_no,
       cidade, nivel_cliente, data_alteracao_nivel, valid_from, ingest_date AS valid_to
FROM runs LEFT JOIN days USING (day_no)
