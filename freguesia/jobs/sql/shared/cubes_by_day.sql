-- One cube per `as_of` day of the enclosing query's `members` (customers) and `bought` (purchases).
WITH measures AS (
    SELECT as_of, id_pessoa, produto, grouping(produto) = 1 AS is_total, (as_of - max(day))::INT AS recency,
           count(amount) AS frequency, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS value
    FROM members LEFT JOIN bought USING (as_of, id_pessoa)
    GROUP BY GROUPING SETS ((as_of, id_pessoa, produto), (as_of, id_pessoa))
), scored AS $scored_measures
SELECT as_of, id_pessoa, cidade, nivel_cliente, p.produto,
       p.recency AS recencia_dias_prod, p.frequency AS frequencia_prod, p.value AS valor_total_prod,
       p.r AS r_score_prod, p.f AS f_score_prod, p.v AS v_score_prod, p.rfv AS rfv_score_prod,
       p.segment AS cluster_rfv_prod,
       t.recency AS recencia_dias_total, t.frequency AS frequencia_total, t.value AS valor_total_geral,
       t.r AS r_score_total, t.f AS f_score_total, t.v AS v_score_total, t.rfv AS rfv_score_total,
       t.segment AS cluster_rfv_total
FROM members JOIN scored p USING (as_of, id_pessoa) JOIN scored t USING (as_of, id_pessoa)
WHERE t.is_total AND NOT p.is_total
