SELECT CASE WHEN ingest_date < '2024-01-01' THEN 1 WHEN ingest_date < '2024-02-01' THEN 2 ELSE 3 END AS load_no,
       date_trunc('month', data_transacao)::DATE AS transaction_month, count(*) AS n_rows,
       coalesce(sum(valor_transacao), 0)::DECIMAL(28, 2) AS net_amount,
       count(*) FILTER (ingest_date - data_transacao > 7) AS n_late,
       max(ingest_date - data_transacao)::INT AS max_delay_days
FROM $silver_transactions
GROUP BY ALL
