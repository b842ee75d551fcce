SELECT ingest_date, id_pessoa, count(*) AS n_rows,
       count(DISTINCT (cidade, nivel_cliente, data_alteracao_nivel)) AS n_versions
FROM $register_rows
GROUP BY ALL
HAVING count(*) > 1
