WITH lines AS (SELECT * FROM canon_cidades)
SELECT * FROM $keyed_lines
