-- Walks through each buyer's refunds of an amount, and gives each the oldest purchase that is still unused.
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT id_pessoa, abs(valor_transacao) AS amount, data_transacao AS day, valor_transacao < 0 AS is_refund
    FROM $ledger_rows
    WHERE valor_transacao <> 0
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id_pessoa, amount, is_refund ORDER BY day) AS n
    FROM entries
    WHERE id_pessoa IS NOT NULL AND day IS NOT NULL
), walk AS (
    SELECT id_pessoa, amount, 0::BIGINT AS n, 0::BIGINT AS n_used, NULL::DATE AS day, NULL::DATE AS purchase_date
    FROM numbered
    WHERE is_refund AND n = 1
    UNION ALL
    SELECT r.id_pessoa, r.amount, r.n, coalesce(p.n, w.n_used), r.day, p.day
    FROM walk w
    JOIN numbered r ON r.is_refund AND r.id_pessoa = w.id_pessoa AND r.amount = w.amount AND r.n = w.n + 1
    LEFT JOIN (FROM numbered WHERE NOT is_refund) p
        ON p.id_pessoa = w.id_pessoa AND p.amount = w.amount AND p.n = w.n_used + 1 AND p.day <= r.day
), refunds AS (
    SELECT id_pessoa, day, amount, if(purchase_date IS NULL, 'no_purchase', 'matched') AS status, purchase_date
    FROM walk
    WHERE n > 0
    UNION ALL
    SELECT id_pessoa, day, amount, if(id_pessoa IS NULL, 'no_id', 'no_date'), NULL
    FROM entries
    WHERE is_refund AND (id_pessoa IS NULL OR day IS NULL)
)
SELECT id_pessoa, day AS refund_date, amount, status, purchase_date, count(*) AS n_refunds FROM refunds GROUP BY ALL
