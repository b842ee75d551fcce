SELECT c.*, cidade_padronizada, city_match_key,
       round(city_match_score::DECIMAL(12, 6), 2)::DECIMAL(6, 2) AS city_match_score
FROM $current_customers c JOIN $city_matches ON spelling IS NOT DISTINCT FROM cidade
