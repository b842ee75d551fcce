-- The score of each (`value_key`, `match_key`) of the enclosing query's `pairs`. Every comparison that
-- can give the score becomes a row; the shorter text must fit the 62 bits used for the LCS.
WITH worded AS (
    SELECT DISTINCT value_key, match_key,
           greatest(len(value_key), len(match_key)) / least(len(value_key), len(match_key)) AS stretch,
           list_sort(regexp_extract_all(value_key, '[a-z]+')) AS words_a,
           list_sort(regexp_extract_all(match_key, '[a-z]+')) AS words_b
    FROM pairs
), grouped AS (
    SELECT *, if(stretch <= 8, 0.9, 0.6)::DOUBLE AS s,
           list_sort(list_intersect(words_a, words_b)) AS shared,
           list_sort(list_distinct([w FOR w IN words_a IF NOT list_contains(words_b, w)])) AS rest_a,
           list_sort(list_distinct([w FOR w IN words_b IF NOT list_contains(words_a, w)])) AS rest_b
    FROM worded
), comparisons AS (
    SELECT value_key, match_key, unnest(if(stretch < 1.5, [
               {a: [value_key], b: [match_key], weight: 1.0, slides: false},
               {a: words_a, b: words_b, weight: 0.95, slides: false},
               {a: shared || rest_a, b: shared || rest_b, weight: 0.95, slides: false},
               {a: shared, b: shared || rest_a, weight: 0.95, slides: false},
               {a: shared, b: shared || rest_b, weight: 0.95, slides: false}
           ], [
               {a: [value_key], b: [match_key], weight: 1.0, slides: false},
               {a: [value_key], b: [match_key], weight: s, slides: true},
               {a: shared, b: shared, weight: 0.95 * s, slides: false},
               {a: words_a, b: words_b, weight: 0.95 * s, slides: true},
               {a: rest_a, b: rest_b, weight: 0.95 * s, slides: true}
           ]), max_depth := 2)
    FROM grouped
), phrased AS (
    SELECT value_key, match_key, slides, max(weight) AS weight,
           array_to_string(a, ' ') AS x, array_to_string(b, ' ') AS y
    FROM comparisons
    WHERE len(a) > 0 AND len(b) > 0
    GROUP BY ALL
), oriented AS (
    SELECT *, x AS short, y AS long FROM phrased WHERE len(x) <= len(y)
    UNION ALL
    SELECT *, y, x FROM phrased WHERE len(y) <= len(x)
), masked AS (
    SELECT value_key, match_key, slides, weight, len(short) AS width,
           [coalesce(list_bit_or([1::BIGINT << (i - 1) FOR i IN range(1, len(short) + 1) IF short[i] = c]), 0)
            FOR c IN string_split(long, '')] AS masks
    FROM oriented
), windows AS (
    SELECT value_key, match_key, weight, width, (1::BIGINT << width) - 1 AS ones,
           unnest(if(slides, [masks[greatest(i, 1):i + width - 1] FOR i IN range(2 - width, len(masks) + 1)],
                     [masks])) AS part
    FROM masked
)
SELECT value_key, match_key,
       round(max(weight * 200 / (width + len(part)) * (width - bit_count(
           list_reduce(part, lambda v, m: ((v + (v & m)) | (v & ~m)) & ones, ones)))), 6) AS score
FROM windows
GROUP BY ALL
