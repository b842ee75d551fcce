SELECT t.ingest_date, count(*) AS n_rows, count(*) FILTER (is_empty) AS n_empty,
       count(*) FILTER (NOT is_empty AND t.id_pessoa IS NULL) AS n_null_id,
       count(*) FILTER (NOT is_empty AND data_transacao IS NULL) AS n_null_date,
       count(*) FILTER (NOT is_empty AND valor_transacao IS NULL) AS n_null_amount,
       count(*) FILTER (valor_transacao < 0) AS n_negative,
       count(*) FILTER (data_transacao > t.ingest_date) AS n_future,
       count(*) FILTER (NOT is_empty AND c.id_pessoa IS NULL) AS n_orphans
FROM $ledger_rows t LEFT JOIN $current_customers c ON c.id_pessoa = t.id_pessoa
GROUP BY ALL
