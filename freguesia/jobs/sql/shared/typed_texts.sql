-- Each distinct `raw` of the enclosing query's `texts`, cleaned and read as every type.
WITH trimmed AS (
    SELECT DISTINCT raw, regexp_replace(raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g') AS clean
    FROM texts
), recognised AS (
    SELECT raw, clean,
           CASE WHEN regexp_full_match(clean, '\d{4}-\d\d-\d\d') THEN try_strptime(clean, '%Y-%m-%d')
                WHEN regexp_full_match(clean, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(clean, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(clean, '\d\d?/\d\d?/\d{4}') THEN try_strptime(clean, '%d/%m/%Y')
           END AS any_moment,
           CASE WHEN regexp_full_match(clean, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN clean END AS number
    FROM trimmed
    WHERE clean NOT IN $missing_markers
)
SELECT raw, clean,
       CASE WHEN year(any_moment) BETWEEN 1678 AND 2261 THEN any_moment END AS moment,
       try_cast(number AS DECIMAL(18, 2)) AS amount,
       try_cast(number AS DECIMAL(6, 0)) AS tier,
       CASE WHEN try_cast(number AS DECIMAL(38, 15)) % 1 = 0
            THEN try_cast(try_cast(number AS DECIMAL(38, 15)) AS BIGINT) END AS id
FROM recognised
