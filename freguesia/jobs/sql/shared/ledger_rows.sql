-- Every raw transaction row, cleaned and typed, the empty ones included.
WITH texts AS (SELECT unnest([data_transacao, produto, valor_transacao, num_loja]) AS raw FROM raw_transacoes),
typed AS $typed_texts
SELECT t.id_pessoa, d.moment::DATE AS data_transacao, p.clean AS produto, v.amount AS valor_transacao,
       s.clean AS num_loja, t.ingest_date, d.clean AS date_text, v.clean AS amount_text,
       t.id_pessoa IS NULL AND coalesce(d.clean, p.clean, v.clean, s.clean) IS NULL AS is_empty
FROM raw_transacoes t
LEFT JOIN typed d ON d.raw = t.data_transacao
LEFT JOIN typed p ON p.raw = t.produto
LEFT JOIN typed v ON v.raw = t.valor_transacao
LEFT JOIN typed s ON s.raw = t.num_loja
