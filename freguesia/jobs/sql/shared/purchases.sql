SELECT id_pessoa, data_transacao AS day, produto_padronizado AS produto, valor_transacao AS amount,
       num_loja, ingest_date, date_trunc('month', data_transacao)::DATE AS month_start,
       produto_padronizado IS NOT DISTINCT FROM 'Vale Pre Pago' AS is_vale,
       produto_padronizado IS NOT DISTINCT FROM 'Recarga Digital' AS is_recarga,
       if(is_vale OR is_recarga, produto_padronizado, 'other') AS product_group
FROM $silver_transactions
WHERE valor_transacao > 0
