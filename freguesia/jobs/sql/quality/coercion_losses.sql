WITH ledger AS $ledger_rows, register AS $register_rows,
lost (column_name, lost_text, ingest_date) AS (
    SELECT 'data_transacao', date_text, ingest_date FROM ledger WHERE data_transacao IS NULL
    UNION ALL SELECT 'valor_transacao', amount_text, ingest_date FROM ledger WHERE valor_transacao IS NULL
    UNION ALL SELECT 'nivel_cliente', tier_text, ingest_date FROM register WHERE nivel_cliente IS NULL
    UNION ALL SELECT 'data_alteracao_nivel', date_text, ingest_date FROM register WHERE data_alteracao_nivel IS NULL
)
SELECT column_name, lost_text, count(*) AS n_rows, min(ingest_date) AS first_ingest_date,
       max(ingest_date) AS last_ingest_date
FROM lost
WHERE lost_text IS NOT NULL
GROUP BY ALL
