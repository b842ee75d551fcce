WITH delivered AS (
    SELECT *, if(ingest_date = max(ingest_date) OVER (), 'stream', 'batch') AS route
    FROM $ingested_files
    QUALIFY file_id = max(file_id) OVER (PARTITION BY ingest_date, dataset, file_name)
)
SELECT ingest_date, dataset, file_name, route, sha256, encoding, n_rows, header_names,
       lag(ingest_date) OVER source AS previous_date, n_rows - lag(n_rows) OVER source AS row_change,
       sha256 = lag(sha256) OVER source AS same_bytes, header_names = lag(header_names) OVER source AS same_header
FROM delivered
WHERE readable
WINDOW source AS (PARTITION BY dataset, file_name ORDER BY ingest_date)
