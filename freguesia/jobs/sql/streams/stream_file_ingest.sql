SELECT f.ingest_date, f.dataset, count(*) AS n_files, sum(octet_length(file_bytes))::BIGINT AS n_bytes,
       count(*) FILTER (NOT readable) AS n_unreadable, count(*) FILTER (encoding = 'latin-1') AS n_latin1,
       coalesce(sum(n_rows), 0)::BIGINT AS n_rows
FROM raw_files f JOIN $ingested_files USING (file_id)
GROUP BY ALL
