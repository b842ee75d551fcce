WITH pairs AS (SELECT value_key, match_key FROM (SELECT DISTINCT value_key FROM $city_keys), $dictionary_keys)
SELECT * FROM $pair_scores
