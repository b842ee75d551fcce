-- The match key of each distinct `spelling` of the enclosing query's `spellings`. DuckDB has no NFKD,
-- so the compatibility forms found in Portuguese text are spelled out.
WITH folded AS (
    SELECT DISTINCT spelling,
           strip_accents(replace(replace(translate(
               regexp_replace(lower(coalesce(spelling, '')), '\p{Zs}', ' ', 'g'),
               'ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚªº',
               'abcdefghijklmnopqrstuvwxyzao'), 'ﬁ', 'fi'), 'ﬂ', 'fl')) AS plain
    FROM spellings
)
SELECT spelling,
       regexp_replace(regexp_replace(regexp_replace(plain, '[^a-z\s\v\x85]', ' ', 'g'),
                                     '[\s\v\x85]{2,}', ' ', 'g'), '^[^a-z]|[^a-z]\z', '', 'g') AS value_key
FROM folded
