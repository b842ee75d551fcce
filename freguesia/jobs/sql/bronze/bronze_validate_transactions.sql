SELECT file_id, id_pessoa, data_transacao, produto, valor_transacao, num_loja, ingest_date
FROM $validated_rows
WHERE dataset = 'transacoes' AND is_newest
