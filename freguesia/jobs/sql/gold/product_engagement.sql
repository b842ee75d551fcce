SELECT produto, cluster_rfv_prod, count(*) AS n_customers, sum(valor_total_prod)::DECIMAL(28, 2) AS product_value,
       avg(rfv_score_prod) AS mean_product_score, avg(rfv_score_total) AS mean_overall_score,
       count(*) FILTER (cluster_rfv_total <> cluster_rfv_prod) AS n_higher_overall
FROM $rfv_cube
WHERE frequencia_prod > 0
GROUP BY ALL
