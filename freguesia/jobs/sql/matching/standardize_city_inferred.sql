WITH lines AS (SELECT rank_no AS line_no, city_name AS line_text FROM $infer_dictionary),
spellings AS (SELECT id_pessoa, cidade AS spelling FROM $register_rows WHERE is_newest)
SELECT id_pessoa, s.spelling AS cidade, display_name AS cidade_padronizada, match_key AS city_match_key,
       score AS city_match_score
FROM spellings s JOIN $matched_spellings m ON m.spelling IS NOT DISTINCT FROM s.spelling
