SELECT month_start, tier AS nivel_cliente, count(*) AS n_purchases, sum(amount)::DECIMAL(28, 2) AS purchase_value,
       count(DISTINCT p.id_pessoa) AS n_buyers
FROM $traceable_purchases p ASOF LEFT JOIN $tier_events e ON e.id_pessoa = p.id_pessoa AND p.day >= e.change_date
GROUP BY ALL
