SELECT cluster_rfv_total, count(*) AS n_customers, sum(valor_total_geral)::DECIMAL(28, 2) AS purchase_value,
       suggested_action
FROM $rfv_by_customer JOIN $segment_actions USING (cluster_rfv_total)
GROUP BY ALL
