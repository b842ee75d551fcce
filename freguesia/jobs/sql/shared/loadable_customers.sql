-- Per snapshot, the ids whose rows agree.
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (tier_text, date_text) FROM $register_rows WHERE id_pessoa IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY ingest_date, id_pessoa) = 1
