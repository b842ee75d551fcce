-- The customer rows of all snapshots that survive cleaning, typed.
WITH texts AS (SELECT unnest([cidade, nivel_cliente, data_alteracao_nivel]) AS raw FROM raw_clientes),
typed AS $typed_texts
SELECT r.id_pessoa, c.clean AS cidade, n.tier AS nivel_cliente, d.moment::DATE AS data_alteracao_nivel,
       r.ingest_date, n.clean AS tier_text, d.clean AS date_text,
       r.ingest_date = (SELECT max(ingest_date) FROM raw_clientes) AS is_newest
FROM raw_clientes r
LEFT JOIN typed c ON c.raw = r.cidade
LEFT JOIN typed n ON n.raw = r.nivel_cliente
LEFT JOIN typed d ON d.raw = r.data_alteracao_nivel
WHERE r.id_pessoa IS NOT NULL OR coalesce(c.clean, n.clean, d.clean) IS NOT NULL
