-- Every field of every readable file. Record 0 is the header.
WITH decoded AS (
    SELECT file_id, try(decode(file_bytes)) AS as_utf8,
           if(as_utf8 IS NULL, 'latin-1', 'utf-8') AS encoding,
           coalesce(regexp_replace(as_utf8, '^\x{FEFF}', ''), array_to_string(
               [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(file_bytes), '..')], '')) AS body
    FROM raw_files
), split AS (
    SELECT file_id, encoding,
           regexp_extract_all(body || chr(10), '(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^,\n]*)[,\n]') AS tokens
    FROM decoded
), tokens AS (
    SELECT file_id, encoding, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM split
), lined AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)\z', '') AS field,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
), filled AS (
    SELECT *, regexp_extract(field, '(?s)^("(?:[^"]|"")*")((?:[^"].*)?)\z', ['quoted', 'rest']) AS parts
    FROM lined
    QUALIFY count(*) OVER (PARTITION BY file_id, line_no) > 1 OR NOT regexp_full_match(field, '[ \t]*')
), cells AS (
    SELECT file_id, encoding,
           dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
           row_number() OVER (PARTITION BY file_id, line_no ORDER BY token_no)::INT AS column_no,
           if(parts.quoted = '', field, replace(parts.quoted[2:-2], '""', '"') || parts.rest) AS cell,
           starts_with(field, '"') AND parts.quoted = '' AS is_unclosed
    FROM filled
)
SELECT * EXCLUDE (is_unclosed)
FROM cells
WINDOW file AS (PARTITION BY file_id)
QUALIFY NOT bool_or(is_unclosed) OVER file AND max(column_no) OVER file = count(*) FILTER (record_no = 0) OVER file
