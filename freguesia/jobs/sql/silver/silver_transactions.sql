SELECT id_pessoa, data_transacao, produto, produto_padronizado, valor_transacao, num_loja, ingest_date
FROM $matched_ledger
