-- The best of the enclosing query's dictionary `lines` for each of its `spellings`.
WITH entries AS $keyed_lines,
keyed AS $keyed_spellings,
pairs AS (SELECT value_key, match_key FROM keyed, entries WHERE value_key <> ''),
best AS (
    SELECT * FROM $pair_scores JOIN entries USING (match_key)
    QUALIFY row_number() OVER (PARTITION BY value_key ORDER BY score DESC, first_line_no) = 1
), named AS (
    SELECT spelling, value_key, coalesce(score, 0) AS score,
           if(score >= 80, match_key, '') AS match_key,
           if(score >= 80, canonical_name, spelling) AS name
    FROM keyed LEFT JOIN best USING (value_key)
)
SELECT *, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(name, '[^\s\v\x85\pZ]+')], ' ')
          AS display_name
FROM named
