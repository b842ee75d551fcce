SELECT id_pessoa, cidade_padronizada AS cidade, nivel_cliente,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS volume_total,
       coalesce(sum(amount) FILTER (is_recarga), 0)::DECIMAL(18, 2) AS volume_recarga,
       coalesce(sum(amount) FILTER (is_vale), 0)::DECIMAL(18, 2) AS volume_pre_pago
FROM $silver_customers LEFT JOIN $purchases USING (id_pessoa)
GROUP BY ALL
