WITH counted AS (
    SELECT file_id, column_no, any_value(cell) FILTER (record_no = 0) AS raw_name, n_rows,
           n_rows - count(*) FILTER (record_no > 0 AND cell NOT IN $missing_markers) AS n_null
    FROM (SELECT *, max(record_no) OVER (PARTITION BY file_id) AS n_rows FROM $file_cells)
    GROUP BY file_id, column_no, n_rows
)
SELECT * FROM $rounded_shares
