-- The enclosing query's dictionary `lines`, keyed for matching.
WITH spellings AS (SELECT line_text AS spelling FROM lines)
SELECT value_key AS match_key,
       regexp_replace(arg_max(line_text, line_no), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g') AS canonical_name,
       min(line_no)::BIGINT AS first_line_no
FROM lines JOIN $keyed_spellings ON spelling = line_text
WHERE value_key <> ''
GROUP BY value_key
