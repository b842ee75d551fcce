-- Scores every coming day without a purchase, and once (`days_ahead` null) with one more purchase today.
WITH today AS (
    SELECT *, ((valor_total_geral::DECIMAL(38, 2) * 100)::HUGEINT // greatest(frequencia_total, 1))::DECIMAL(20, 0)
              * 0.01 AS usual_amount
    FROM $rfv_by_customer
), waits AS (
    SELECT *, unnest(range(greatest(1, -recencia_dias_total), 242 - recencia_dias_total))::INT AS days_ahead FROM today
), measures AS (
    SELECT id_pessoa, days_ahead, recencia_dias_total + days_ahead AS recency, frequencia_total AS frequency,
           valor_total_geral AS value
    FROM waits
    UNION ALL
    SELECT id_pessoa, NULL, 0, frequencia_total + 1, valor_total_geral + usual_amount FROM today
)
SELECT id_pessoa, cluster_rfv_total,
       DATE '2024-02-01' + min(days_ahead) FILTER (segment <> cluster_rfv_total) AS downgrade_date,
       arg_min(segment, days_ahead) FILTER (segment <> cluster_rfv_total) AS cluster_after_downgrade,
       usual_amount::DECIMAL(18, 2) AS usual_amount,
       any_value(segment) FILTER (days_ahead IS NULL) AS cluster_after_purchase
FROM today JOIN $scored_measures USING (id_pessoa)
GROUP BY id_pessoa, cluster_rfv_total, today.usual_amount
