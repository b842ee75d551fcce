WITH measures AS (
    SELECT id_pessoa, produto, max(day) AS last_date, DATE '2024-02-01' - max(day) AS recency,
           count(*) AS frequency, sum(amount)::DECIMAL(18, 2) AS value,
           CASE WHEN min(ingest_date) >= '2024-01-01' THEN 'inserted'
                WHEN max(ingest_date) >= '2024-01-01' THEN 'updated' ELSE 'unchanged' END AS merge_action
    FROM $purchases
    WHERE id_pessoa IS NOT NULL
    GROUP BY id_pessoa, produto
)
SELECT id_pessoa, produto, last_date, frequency AS frequencia_prod, value AS valor_total_prod,
       rfv AS rfv_score_prod, segment AS cluster_rfv_prod, merge_action
FROM $scored_measures
