SELECT grouping(cidade) = 0 AS by_cidade, grouping(nivel_cliente) = 0 AS by_nivel,
       grouping(cluster_rfv_total) = 0 AS by_cluster, cidade, nivel_cliente, cluster_rfv_total,
       count(*) AS n_customers, sum(frequencia_total)::BIGINT AS n_purchases,
       sum(valor_total_geral)::DECIMAL(28, 2) AS purchase_value, avg(recencia_dias_total) AS mean_recency_days
FROM $rfv_by_customer
JOIN (SELECT id_pessoa, cidade_padronizada AS cidade, nivel_cliente FROM $silver_customers) USING (id_pessoa)
GROUP BY CUBE (cidade, nivel_cliente, cluster_rfv_total)
HAVING count(*) > 0
