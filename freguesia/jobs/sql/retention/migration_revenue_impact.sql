SELECT id_pessoa, first_recarga AS adoption_date,
       coalesce(sum(amount) FILTER (is_vale AND day - first_recarga BETWEEN -90 AND -1), 0)::DECIMAL(28, 2)
           AS vale_before,
       coalesce(sum(amount) FILTER (is_vale AND day - first_recarga BETWEEN 0 AND 89), 0)::DECIMAL(28, 2)
           AS vale_after,
       coalesce(sum(amount) FILTER (is_recarga AND day - first_recarga BETWEEN 0 AND 89), 0)::DECIMAL(28, 2)
           AS recarga_after,
       (vale_after + recarga_after - vale_before)::DECIMAL(28, 2) AS value_change,
       first_recarga + 89 <= '2024-02-01' AS is_complete
FROM $product_migration_status JOIN $traceable_purchases USING (id_pessoa)
WHERE first_vale < first_recarga
GROUP BY id_pessoa, first_recarga
