SELECT DISTINCT cidade, cidade_padronizada, city_match_key, city_match_score FROM $standardize_city
