SELECT date_trunc('month', t.ingest_date)::DATE AS delivery_month,
       CASE WHEN is_empty THEN 'empty' WHEN valor_transacao IS NULL THEN 'no_amount'
            WHEN valor_transacao <= 0 THEN 'not_positive' WHEN c.id_pessoa IS NULL THEN 'orphan'
            ELSE 'in_cube' END AS fate,
       count(*) AS n_rows, coalesce(sum(valor_transacao), 0)::DECIMAL(28, 2) AS amount
FROM $ledger_rows t LEFT JOIN $current_customers c ON c.id_pessoa = t.id_pessoa
GROUP BY ALL
