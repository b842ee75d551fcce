SELECT ingest_date, threshold::INT AS threshold, count(*) AS n_rows,
       count(*) FILTER (city_match_score >= threshold) AS n_matched, 100 * n_matched / n_rows AS coverage_pct,
       count(DISTINCT cidade) FILTER (city_match_score < threshold) AS n_unmatched_spellings
FROM $register_rows JOIN $city_matches ON spelling IS NOT DISTINCT FROM cidade,
     generate_series(70, 100, 5) AS thresholds (threshold)
GROUP BY ingest_date, thresholds.threshold
