-- The overall columns for the enclosing query's `accounts`: an id with each of its purchases, or none.
WITH measures AS (
    SELECT id_pessoa, (DATE '2024-02-01' - max(day))::INT AS recency, count(amount) AS frequency,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS value
    FROM accounts
    GROUP BY id_pessoa
)
SELECT id_pessoa, recency AS recencia_dias_total, frequency AS frequencia_total, value AS valor_total_geral,
       r AS r_score_total, f AS f_score_total, v AS v_score_total, rfv AS rfv_score_total,
       segment AS cluster_rfv_total
FROM $scored_measures
