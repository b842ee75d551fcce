WITH buyers AS (
    SELECT id_pessoa, min(day) FILTER (is_vale) AS first_vale, max(day) FILTER (is_vale) AS last_vale,
           min(day) FILTER (is_recarga) AS first_recarga, sum(amount) FILTER (is_vale) AS vale_value,
           first_recarga IS NULL AND last_vale >= DATE '2024-02-01' - 120 AS is_prospect
    FROM $traceable_purchases
    WHERE day <= DATE '2024-02-01'
    GROUP BY id_pessoa
    HAVING first_vale IS NOT NULL AND (first_recarga IS NULL OR first_vale < first_recarga)
)
SELECT cidade_padronizada AS cidade, nivel_cliente, count(*) AS n_voucher_buyers, count(first_recarga) AS n_adopters,
       count(*) FILTER (last_vale <= first_recarga) AS n_migrated, n_adopters / n_voucher_buyers AS adoption_rate,
       count(*) FILTER (is_prospect) AS n_prospects,
       coalesce(sum(vale_value) FILTER (is_prospect), 0)::DECIMAL(28, 2) AS prospect_value
FROM buyers JOIN $silver_customers USING (id_pessoa)
GROUP BY cidade_padronizada, nivel_cliente
