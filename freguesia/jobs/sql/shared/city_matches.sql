-- Every city spelling of the register against the city dictionary.
WITH lines AS (SELECT * FROM canon_cidades),
spellings AS (SELECT cidade AS spelling FROM $register_rows)
SELECT spelling, value_key AS cidade_normalizada, display_name AS cidade_padronizada,
       match_key AS city_match_key, score AS city_match_score
FROM $matched_spellings
