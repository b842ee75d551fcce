SELECT num_loja, count(*) AS n_purchases, sum(amount)::DECIMAL(28, 2) AS purchase_value,
       coalesce(sum(amount) FILTER (is_recarga), 0)::DOUBLE / sum(amount)::DOUBLE AS recarga_share,
       median(amount::DECIMAL(21, 3))::DOUBLE AS median_amount, count(DISTINCT id_pessoa) AS n_buyers,
       count(DISTINCT id_pessoa) FILTER (cluster_rfv_total = 'Clientes VIP') AS n_vip,
       count(DISTINCT id_pessoa) FILTER (cluster_rfv_total = 'Em risco') AS n_at_risk
FROM $purchases LEFT JOIN $rfv_by_customer USING (id_pessoa)
GROUP BY num_loja
