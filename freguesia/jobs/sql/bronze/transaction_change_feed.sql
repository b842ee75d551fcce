WITH accepted AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY file_name ORDER BY ingest_date, file_id) AS previous_file_id,
           file_name, ingest_date
    FROM raw_files JOIN $header_audit USING (file_id)
    WHERE dataset = 'transacoes'
    GROUP BY file_id, file_name, ingest_date
    HAVING NOT bool_or(collides) AND bool_or(normalized_name = 'PRODUTO')
), sides AS (SELECT *, unnest([file_id, previous_file_id]) AS in_file, unnest([1, -1]) AS sign FROM accepted)
SELECT sides.file_id, previous_file_id, file_name, sides.ingest_date,
       id_pessoa, data_transacao, produto, valor_transacao, num_loja, sum(sign)::BIGINT AS n_change
FROM sides JOIN $validated_rows records ON records.file_id = in_file
GROUP BY ALL
HAVING n_change <> 0
