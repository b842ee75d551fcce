SELECT *, count(*) OVER (PARTITION BY file_id, normalized_name) > 1 AS collides
FROM (
    SELECT file_id, column_no, cell AS raw_name,
           upper(trim(regexp_replace(cell, '[^\pL\pN]+', '_', 'g'), '_')) AS normalized_name
    FROM $file_cells
    WHERE record_no = 0
)
