SELECT id_pessoa, cidade, nivel_cliente, data_alteracao_nivel, ingest_date,
       if(id_pessoa IS NULL, 'null_id', 'conflicting_id') AS reason, count(*) AS n_rows
FROM $register_rows ANTI JOIN $loadable_customers USING (ingest_date, id_pessoa)
GROUP BY ALL
