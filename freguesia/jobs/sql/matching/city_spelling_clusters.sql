WITH RECURSIVE counted AS (SELECT value_key, count(*) AS n_rows FROM $city_keys GROUP BY ALL),
links AS (
    SELECT a.value_key AS here, b.value_key AS there
    FROM counted a, counted b
    WHERE abs(len(a.value_key) - len(b.value_key)) <= 1 AND levenshtein(a.value_key, b.value_key) = 1
), reached (value_key, relative) AS (
    SELECT value_key, value_key FROM counted
    UNION
    SELECT value_key, there FROM reached JOIN links ON here = relative
)
SELECT own.value_key, own.n_rows, first(kin.value_key ORDER BY kin.n_rows DESC, kin.value_key) AS family_key,
       count(*) AS family_size, sum(kin.n_rows)::BIGINT AS family_rows
FROM counted own JOIN reached USING (value_key) JOIN counted kin ON kin.value_key = relative
GROUP BY own.value_key, own.n_rows
