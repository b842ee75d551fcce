SELECT row_number() OVER (ORDER BY valor_total_geral DESC, recencia_dias_total NULLS LAST, id_pessoa)::INT
           AS priority_no,
       id_pessoa, cluster_rfv_total, valor_total_geral, recencia_dias_total, suggested_action
FROM $rfv_by_customer JOIN $segment_actions USING (cluster_rfv_total)
WHERE cluster_rfv_total IN ('Em risco', 'Adormecidos', 'Inativos')
QUALIFY priority_no <= 1000
