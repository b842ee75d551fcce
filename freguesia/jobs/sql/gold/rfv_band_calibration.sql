WITH buyers AS (SELECT * FROM $rfv_by_customer WHERE frequencia_total > 0),
ordered AS (
    SELECT list_sort(list(recencia_dias_total) FILTER (recencia_dias_total IS NOT NULL)) AS r,
           list_sort(list(frequencia_total)) AS f, list_sort(list(valor_total_geral)) AS v
    FROM buyers
), edges AS (
    SELECT r[(len(r) * k + 4) // 5] AS r, f[(len(f) * k + 4) // 5] AS f, v[(len(v) * k + 4) // 5] AS v
    FROM ordered, generate_series(1, 4) AS fifths (k)
)
SELECT id_pessoa,
       if(recencia_dias_total IS NULL, 1, 5 - count(*) FILTER (r < recencia_dias_total))::INT AS r_score,
       (1 + count(*) FILTER (f < frequencia_total))::INT AS f_score,
       (1 + count(*) FILTER (v < valor_total_geral))::INT AS v_score,
       ['Inativos', 'Adormecidos', 'Em risco', 'Engajados', 'Clientes VIP'][(r_score + f_score + v_score + 2) // 3]
           AS calibrated_cluster,
       cluster_rfv_total
FROM buyers, edges
GROUP BY id_pessoa, recencia_dias_total, cluster_rfv_total
