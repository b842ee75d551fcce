-- The cleaned, typed records of all accepted files of both datasets.
WITH headers AS $header_audit,
accepted AS (
    SELECT file_id, ingest_date, dataset
    FROM raw_files JOIN headers USING (file_id)
    GROUP BY ALL
    HAVING NOT bool_or(collides) AND bool_or(normalized_name = if(dataset = 'clientes', 'CIDADE', 'PRODUTO'))
), texts AS (SELECT *, cell AS raw FROM $file_cells WHERE record_no > 0)
SELECT file_id, ingest_date, dataset,
       ingest_date = (SELECT max(ingest_date) FROM raw_files WHERE dataset = accepted.dataset) AS is_newest,
       any_value(id) FILTER (normalized_name = 'ID_PESSOA') AS id_pessoa,
       any_value(clean) FILTER (normalized_name = 'CIDADE') AS cidade,
       any_value(tier) FILTER (normalized_name = 'NIVEL_CLIENTE') AS nivel_cliente,
       any_value(moment) FILTER (normalized_name = 'DATA_ALTERACAO_NIVEL') AS data_alteracao_nivel,
       any_value(moment) FILTER (normalized_name = 'DATA') AS data_transacao,
       any_value(clean) FILTER (normalized_name = 'PRODUTO') AS produto,
       any_value(amount) FILTER (normalized_name = 'VALOR_TRANSACAO') AS valor_transacao,
       any_value(clean) FILTER (normalized_name = 'NUM_LOJA') AS num_loja
FROM accepted JOIN texts USING (file_id) JOIN headers USING (file_id, column_no) JOIN $typed_texts USING (raw)
GROUP BY file_id, ingest_date, dataset, record_no
