WITH newest AS (
    SELECT DISTINCT id_pessoa, ingest_date, cidade, nivel_cliente, data_alteracao_nivel
    FROM $register_rows
    WHERE id_pessoa IS NOT NULL
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY id_pessoa)
)
SELECT id_pessoa, ingest_date, count(*) > 1 AS in_conflict,
       if(in_conflict, NULL, any_value(cidade_padronizada)) AS cidade_padronizada,
       if(in_conflict, NULL, any_value(nivel_cliente)) AS nivel_cliente,
       if(in_conflict, NULL, any_value(data_alteracao_nivel)) AS data_alteracao_nivel
FROM newest JOIN $city_matches ON spelling IS NOT DISTINCT FROM cidade
GROUP BY id_pessoa, ingest_date
