WITH ingest_log AS (FROM landing_log),
entries AS (
    SELECT record ->> 'bronze_path' AS bronze_path,
           list(record ->> 'sha256' ORDER BY ingest_ts DESC, line_id DESC) AS digests
    FROM $log_records
    WHERE json_type(record, '/bronze_path') = 'VARCHAR' AND json_type(record, '/sha256') = 'VARCHAR'
    GROUP BY ALL
), copies AS (
    SELECT bronze_path, sha256(file_bytes) AS actual_sha256, octet_length(file_bytes) AS n_bytes
    FROM landed_files
    QUALIFY copy_id = max(copy_id) OVER (PARTITION BY bronze_path)
), paths AS (
    SELECT bronze_path,
           CASE WHEN actual_sha256 IS NULL THEN 'lost' WHEN digests IS NULL THEN 'unlogged'
                WHEN digests[1] = actual_sha256 THEN 'intact'
                WHEN list_contains(digests, actual_sha256) THEN 'outdated' ELSE 'altered' END AS status,
           digests[1] AS logged_sha256, actual_sha256, n_bytes
    FROM entries FULL JOIN copies USING (bronze_path)
)
SELECT *, (SELECT min(bronze_path) FROM copies WHERE copies.actual_sha256 = logged_sha256 AND status <> 'intact')
          AS restore_from
FROM paths
