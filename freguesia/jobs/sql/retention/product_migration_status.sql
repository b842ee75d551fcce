SELECT id_pessoa, min(day) FILTER (is_vale) AS first_vale, max(day) FILTER (is_vale) AS last_vale,
       min(day) FILTER (is_recarga) AS first_recarga, max(day) FILTER (is_recarga) AS last_recarga,
       coalesce(sum(amount) FILTER (is_vale), 0)::DECIMAL(28, 2) AS vale_value,
       coalesce(sum(amount) FILTER (is_recarga), 0)::DECIMAL(28, 2) AS recarga_value,
       CASE WHEN first_recarga IS NULL THEN 'vale_only' WHEN first_vale IS NULL THEN 'recarga_only'
            WHEN first_recarga <= first_vale THEN 'recarga_first' WHEN last_vale <= first_recarga THEN 'migrated'
            ELSE 'uses_both' END AS status
FROM $traceable_purchases
WHERE is_vale OR is_recarga
GROUP BY id_pessoa
