SELECT f.file_id, octet_length(f.file_bytes) AS n_bytes, p.file_id AS previous_file_id,
       CASE WHEN p.file_id IS NULL THEN 'new' WHEN p.file_bytes = f.file_bytes THEN 'unchanged' ELSE 'changed' END
           AS status,
       nullif(min(f.file_id) OVER (PARTITION BY f.ingest_date, f.dataset, f.file_bytes), f.file_id) AS copy_of
FROM raw_files f
ASOF LEFT JOIN raw_files p ON p.dataset = f.dataset AND p.file_name = f.file_name AND f.ingest_date > p.ingest_date
