WITH seen AS (SELECT id_pessoa, max(ingest_date) AS last_seen FROM raw_clientes GROUP BY ALL)
SELECT id_pessoa,
       CASE WHEN id_pessoa IS NULL THEN 'no_id'
            WHEN last_seen = (SELECT max(ingest_date) FROM raw_clientes) THEN 'quarantined'
            WHEN last_seen IS NOT NULL THEN 'removed' ELSE 'unknown' END AS reason,
       count(*) AS n_rows,
       coalesce(sum(valor_transacao) FILTER (valor_transacao > 0), 0)::DECIMAL(28, 2) AS purchase_value,
       max(data_transacao) AS last_date
FROM $ledger_rows ANTI JOIN $current_customers USING (id_pessoa) LEFT JOIN seen USING (id_pessoa)
WHERE NOT is_empty
GROUP BY id_pessoa, last_seen
