SELECT id_pessoa, ingest_date, produto, produto_padronizado FROM $silver_transactions
