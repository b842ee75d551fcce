WITH gold AS (
    SELECT 'rfv_cube' AS gold_table, id_pessoa, produto, cidade, nivel_cliente, valor_total_geral AS total,
           if(produto = 'Recarga Digital', valor_total_prod, 0) AS recarga,
           if(produto = 'Vale Pre Pago', valor_total_prod, 0) AS vale
    FROM $rfv_cube
    UNION ALL
    SELECT 'customer_volume_pivot', id_pessoa, NULL, cidade, nivel_cliente, volume_total, volume_recarga,
           volume_pre_pago
    FROM $customer_volume_pivot
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY gold_table, id_pessoa, produto) AS copy_no FROM gold
), registered AS $current_customers
SELECT gold_table, count(copy_no) AS cubo_rows, (SELECT count(*) FROM registered) AS clientes_rows,
       count(*) FILTER (copy_no = 2) AS n_repeated_keys,
       count(copy_no) - count(id_pessoa) AS n_id_pessoa_null,
       count(copy_no) - count(cidade) AS n_cidade_null,
       count(copy_no) - count(nivel_cliente) AS n_nivel_null,
       count(*) FILTER (total < 0) AS neg_total,
       count(*) FILTER (recarga < 0) AS neg_recarga,
       count(*) FILTER (vale < 0) AS neg_pre_pago,
       (SELECT count(*) FROM $ledger_rows ANTI JOIN registered USING (id_pessoa) WHERE NOT is_empty)
           AS transacoes_orfas
FROM (VALUES ('rfv_cube'), ('customer_volume_pivot')) AS checked (gold_table)
LEFT JOIN numbered USING (gold_table)
GROUP BY gold_table
