WITH members AS (
    SELECT DATE '2024-02-01' AS as_of, id_pessoa, cidade_padronizada AS cidade, nivel_cliente
    FROM $silver_customers
), bought AS (SELECT DATE '2024-02-01' AS as_of, * FROM $purchases)
SELECT * EXCLUDE (as_of) FROM $cubes_by_day
