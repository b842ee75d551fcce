WITH ids AS (SELECT ingest_date, id_pessoa, count(*) AS n FROM $register_rows GROUP BY ALL),
offers AS (
    SELECT ingest_date, coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (id_pessoa IS NULL), 0)::BIGINT AS n_null_ids,
           count(id_pessoa) FILTER (n > 1) AS n_repeated_ids, n_null_ids + n_repeated_ids = 0 AS accepted
    FROM (SELECT DISTINCT ingest_date FROM raw_clientes) LEFT JOIN ids USING (ingest_date)
    GROUP BY ingest_date
)
SELECT offers.*, live.ingest_date AS live_ingest_date, coalesce(live.n_rows, 0) AS live_rows
FROM offers ASOF LEFT JOIN (SELECT * FROM offers WHERE accepted) live ON offers.ingest_date >= live.ingest_date
