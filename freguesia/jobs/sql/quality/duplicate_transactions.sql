SELECT id_pessoa, date_text AS data_transacao, produto, amount_text AS valor_transacao, num_loja,
       count(*) AS n_rows, count(DISTINCT ingest_date) AS n_deliveries, min(ingest_date) AS first_ingest_date,
       ((count(*) - 1) * greatest(any_value(t.valor_transacao), 0))::DECIMAL(28, 2) AS excess_value
FROM $ledger_rows t
WHERE NOT is_empty
GROUP BY id_pessoa, date_text, produto, amount_text, num_loja
HAVING count(*) > 1
