-- The log lines that are not blank; `record` is null for a broken one.
WITH parsed AS (
    SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS line
    FROM ingest_log
    WHERE NOT regexp_full_match(line_text, '[\s\v\x85\pZ]*')
), stamped AS (
    SELECT line_id, line,
           CASE WHEN json_type(line, '/source_file') = 'VARCHAR' THEN try_strptime(
               regexp_extract(line ->> 'ingest_ts', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?Z\z'),
               ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) END AS ingest_ts
    FROM parsed
)
SELECT line_id, ingest_ts, CASE WHEN ingest_ts IS NOT NULL THEN line END AS record,
       ingest_ts IS NOT NULL AND row_number() OVER (
           PARTITION BY line ->> 'source_file', ingest_ts::DATE ORDER BY ingest_ts DESC, line_id DESC) = 1 AS is_current
FROM stamped
