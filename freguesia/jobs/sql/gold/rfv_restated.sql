WITH once AS (
    SELECT DISTINCT id_pessoa, date_text, produto, amount_text, num_loja, data_transacao, valor_transacao,
           local_amount, coalesce(valor_transacao, local_amount) AS amount
    FROM $local_amounts
), measures AS (
    SELECT id_pessoa, valor_total_geral, cluster_rfv_total,
           (valor_total_geral - sum(greatest(valor_transacao, 0)))::DECIMAL(28, 2) AS resent_value,
           sum(greatest(local_amount, 0))::DECIMAL(28, 2) AS recovered_value,
           sum(greatest(-amount, 0))::DECIMAL(28, 2) AS refunded_value,
           DATE '2024-02-01' - max(data_transacao) FILTER (amount > 0) AS recency,
           count(*) FILTER (amount > 0) AS frequency, greatest(sum(amount), 0)::DECIMAL(28, 2) AS value
    FROM $rfv_by_customer LEFT JOIN once USING (id_pessoa)
    GROUP BY id_pessoa, valor_total_geral, cluster_rfv_total
)
SELECT id_pessoa, valor_total_geral, cluster_rfv_total, resent_value, recovered_value, refunded_value,
       value AS restated_value, segment AS restated_cluster
FROM $scored_measures
