WITH ranked AS (
    SELECT *, row_number() OVER by_value AS rank_no, sum(valor_total_geral) OVER by_value AS so_far,
           sum(valor_total_geral) OVER () AS total
    FROM $rfv_by_customer
    WHERE frequencia_total > 0
    WINDOW by_value AS (ORDER BY valor_total_geral DESC, id_pessoa)
)
SELECT id_pessoa, rank_no, valor_total_geral, cluster_rfv_total, so_far::DECIMAL(28, 2) AS cumulative_value,
       so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (so_far - valor_total_geral) < 80 * total THEN 'A'
            WHEN 100 * (so_far - valor_total_geral) < 95 * total THEN 'B' ELSE 'C' END AS value_class
FROM ranked
