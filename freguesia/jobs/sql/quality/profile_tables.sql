WITH cells AS (
    SELECT 'raw_transacoes' AS table_name,
           unnest(['id_pessoa', 'data_transacao', 'produto', 'valor_transacao', 'num_loja']) AS column_name,
           unnest([id_pessoa::VARCHAR, data_transacao, produto, valor_transacao, num_loja]) AS cell,
           ingest_date
    FROM (SELECT 1) LEFT JOIN raw_transacoes ON true
    UNION ALL
    SELECT 'raw_clientes', unnest(['id_pessoa', 'cidade', 'nivel_cliente', 'data_alteracao_nivel']),
           unnest([id_pessoa::VARCHAR, cidade, nivel_cliente, data_alteracao_nivel]), ingest_date
    FROM (SELECT 1) LEFT JOIN raw_clientes ON true
), counted AS (
    SELECT table_name, column_name, count(ingest_date) AS n_rows, count(ingest_date) - count(value) AS n_null,
           count(DISTINCT value) AS n_distinct, max(len(value)) FILTER (column_name <> 'id_pessoa')::INT AS max_length
    FROM (SELECT *, CASE WHEN cell NOT IN $missing_markers THEN cell END AS value FROM cells)
    GROUP BY ALL
)
SELECT table_name, column_name, n_rows, n_null, null_share, n_distinct, max_length FROM $rounded_shares
