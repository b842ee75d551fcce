WITH ledger AS (SELECT * FROM $ledger_rows WHERE NOT is_empty), registered AS $current_customers,
placed (column_name, is_below, is_above, is_row) AS (
    SELECT 'data_transacao', data_transacao < '2022-01-01', data_transacao > '2024-02-01', true FROM ledger
    UNION ALL SELECT 'valor_transacao', valor_transacao < 0.01, valor_transacao > 10000, true FROM ledger
    UNION ALL SELECT 'nivel_cliente', nivel_cliente < 1, nivel_cliente > 5, true FROM registered
    UNION ALL
    SELECT 'data_alteracao_nivel', data_alteracao_nivel < '2018-01-01', data_alteracao_nivel > '2024-02-01', true
    FROM registered
)
SELECT column_name, count(is_row) AS n_rows, count(is_row) - count(is_below) AS n_null,
       count(*) FILTER (is_below) AS n_below, count(*) FILTER (is_above) AS n_above,
       count(*) FILTER (NOT is_below AND NOT is_above) AS n_inside
FROM (SELECT unnest(['data_transacao', 'valor_transacao', 'nivel_cliente', 'data_alteracao_nivel']) AS column_name)
LEFT JOIN placed USING (column_name)
GROUP BY ALL
