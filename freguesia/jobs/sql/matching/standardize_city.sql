SELECT id_pessoa, ingest_date, cidade, m.* EXCLUDE (spelling)
FROM $register_rows JOIN $city_matches m ON spelling IS NOT DISTINCT FROM cidade
WHERE is_newest
