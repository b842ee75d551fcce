WITH months AS (
    SELECT month_start, product_group, count(*) AS n_purchases, sum(amount)::DECIMAL(28, 2) AS purchase_value,
           count(DISTINCT id_pessoa) AS n_buyers
    FROM $purchases
    GROUP BY ALL
)
SELECT m.*,
       m.purchase_value::DOUBLE / sum(m.purchase_value) OVER (PARTITION BY m.month_start)::DOUBLE AS value_share,
       m.purchase_value::DOUBLE / p.purchase_value::DOUBLE AS growth_ratio
FROM months m
LEFT JOIN months p ON p.product_group = m.product_group AND p.month_start = m.month_start - INTERVAL 1 MONTH
