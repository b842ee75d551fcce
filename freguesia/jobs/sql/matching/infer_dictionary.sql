WITH titled AS (
    SELECT array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
               cidade, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], '') AS city_name
    FROM $register_rows
    WHERE is_newest AND cidade IS NOT NULL
)
SELECT row_number() OVER (ORDER BY count(*) DESC, city_name)::INT AS rank_no, city_name, count(*) AS n_rows
FROM titled
GROUP BY city_name
QUALIFY rank_no <= 5
