WITH counted AS (SELECT value_key, count(*) AS n_rows FROM $city_keys WHERE is_newest GROUP BY ALL),
ranked AS (
    SELECT value_key, n_rows,
           list(match_key ORDER BY score DESC, first_line_no) AS keys, list(score ORDER BY score DESC) AS scores
    FROM counted JOIN $similarity_join USING (value_key) JOIN $dictionary_keys USING (match_key)
    GROUP BY ALL
)
SELECT value_key,
       CASE WHEN scores[1] >= 70 AND scores[1] < 80 THEN 'near_miss'
            WHEN scores[1] < 100 AND scores[2] >= 80 THEN 'ambiguous' END AS reason,
       keys[1] AS best_key, scores[1] AS best_score, keys[2] AS second_key, scores[2] AS second_score, n_rows
FROM ranked
WHERE reason IS NOT NULL
