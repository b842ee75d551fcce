WITH days AS (
    SELECT ingest_date, row_number() OVER (ORDER BY ingest_date DESC) AS age
    FROM (SELECT DISTINCT ingest_date FROM raw_clientes)
), sides AS (
    SELECT age, id_pessoa, cidade_padronizada, nivel_cliente
    FROM $loadable_customers JOIN days USING (ingest_date) JOIN $city_matches ON spelling IS NOT DISTINCT FROM cidade
)
SELECT id_pessoa,
       CASE WHEN a.age IS NULL THEN 'added' WHEN b.age IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       a.cidade_padronizada AS old_cidade, b.cidade_padronizada AS new_cidade,
       a.nivel_cliente AS old_nivel, b.nivel_cliente AS new_nivel
FROM (SELECT * FROM sides WHERE age = 2) a FULL JOIN (SELECT * FROM sides WHERE age = 1) b USING (id_pessoa)
WHERE change_type <> 'changed' OR old_cidade IS DISTINCT FROM new_cidade OR old_nivel IS DISTINCT FROM new_nivel
