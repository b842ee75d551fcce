-- What landing records about each file, apart from where the copy went.
SELECT file_id, ingest_date, dataset, file_name, sha256(file_bytes) AS sha256,
       n_cols IS NOT NULL AS readable, encoding, n_rows, n_cols, header_names
FROM raw_files
LEFT JOIN (
    SELECT file_id, encoding, max(record_no) AS n_rows, max(column_no) AS n_cols,
           string_agg(cell, '|' ORDER BY column_no) FILTER (record_no = 0) AS header_names
    FROM $file_cells
    GROUP BY ALL
) USING (file_id)
