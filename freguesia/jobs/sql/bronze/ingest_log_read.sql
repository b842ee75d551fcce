SELECT line_id, record IS NOT NULL AS is_valid, record ->> 'dataset' AS dataset,
       record ->> 'source_file' AS source_file, ingest_ts, record ->> 'encoding' AS encoding,
       record ->> 'sha256' AS sha256, (record ->> '/profile/n_rows')::BIGINT AS n_rows,
       (record ->> '/profile/n_cols')::INT AS n_cols, is_current
FROM $log_records
