-- One cube per `as_of` day of the enclosing query's `delivered` validated rows.
WITH agreed AS (
    SELECT *
    FROM (
        SELECT DISTINCT as_of, id_pessoa, cidade, nivel_cliente, data_alteracao_nivel::DATE
        FROM delivered
        WHERE dataset = 'clientes' AND id_pessoa IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY as_of, id_pessoa) = 1
), members AS (
    WITH lines AS (SELECT * FROM canon_cidades), spellings AS (SELECT cidade AS spelling FROM agreed)
    SELECT as_of, id_pessoa, display_name AS cidade, nivel_cliente
    FROM agreed JOIN $matched_spellings ON spelling IS NOT DISTINCT FROM agreed.cidade
), bought AS (
    WITH lines AS $product_lines, spellings AS (SELECT produto AS spelling FROM delivered)
    SELECT as_of, id_pessoa, name AS produto, data_transacao::DATE AS day, valor_transacao AS amount
    FROM delivered JOIN $matched_spellings ON spelling IS NOT DISTINCT FROM delivered.produto
    WHERE dataset = 'transacoes' AND valor_transacao > 0
)
SELECT * FROM $cubes_by_day
