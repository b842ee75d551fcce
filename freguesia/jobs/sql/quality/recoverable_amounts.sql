SELECT num_loja, count(*) AS n_lost, count(local_amount) AS n_recoverable,
       sum(greatest(local_amount, 0))::DECIMAL(28, 2) AS purchase_value,
       sum(greatest(-local_amount, 0))::DECIMAL(28, 2) AS refund_value
FROM $local_amounts
WHERE amount_text IS NOT NULL AND valor_transacao IS NULL
GROUP BY num_loja
