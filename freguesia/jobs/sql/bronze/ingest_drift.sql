WITH runs AS (
    SELECT line_id, record ->> 'source_file' AS source_file, record AS new,
           lag(line_id) OVER same_file AS previous_line_id, lag(record) OVER same_file AS old
    FROM $log_records
    WHERE is_current
    WINDOW same_file AS (PARTITION BY record ->> 'source_file' ORDER BY ingest_ts)
), compared AS (
    SELECT line_id, source_file, previous_line_id,
           (new ->> '/profile/n_rows')::BIGINT < 0.8 * (old ->> '/profile/n_rows')::BIGINT AS rows_dropped,
           (new ->> '/profile/n_rows')::BIGINT > 1.5 * (old ->> '/profile/n_rows')::BIGINT AS rows_jumped,
           (new ->> '/profile/columns') <> (old ->> '/profile/columns') AS columns_changed,
           (new ->> 'encoding') <> (old ->> 'encoding') AS encoding_changed,
           (new ->> 'sha256') = (old ->> 'sha256') AS stale,
           EXISTS (
               SELECT 1
               FROM json_each(new -> '/profile/nulls_pct_by_col') a
               JOIN json_each(old -> '/profile/nulls_pct_by_col') b ON a.key = b.key
               WHERE try_cast(a.value::VARCHAR AS DECIMAL(30, 20)) - try_cast(b.value::VARCHAR AS DECIMAL(30, 20)) > 0.1
           ) AS nulls_rose
    FROM runs
)
SELECT line_id, alert, source_file, previous_line_id
FROM compared
UNPIVOT (applies FOR alert IN (rows_dropped, rows_jumped, columns_changed, encoding_changed, stale, nulls_rose))
WHERE applies
