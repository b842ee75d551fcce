WITH delivered AS (SELECT DATE '2024-02-01' AS as_of, * FROM $validated_rows WHERE is_newest)
SELECT * EXCLUDE (as_of) FROM $cubes_from_files
