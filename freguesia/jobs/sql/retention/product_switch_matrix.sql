WITH baskets AS (
    SELECT id_pessoa, day, month_start,
           CASE WHEN bool_and(is_vale) THEN 'vale' WHEN bool_and(is_recarga) THEN 'recarga' ELSE 'both' END AS basket
    FROM $traceable_purchases
    WHERE is_vale OR is_recarga
    GROUP BY id_pessoa, day, month_start
)
SELECT b.month_start, a.basket AS from_basket, b.basket AS to_basket, count(*) AS n_steps,
       count(DISTINCT b.id_pessoa) AS n_buyers, avg(b.day - a.day) AS mean_gap_days
FROM baskets b ASOF JOIN baskets a ON a.id_pessoa = b.id_pessoa AND b.day > a.day
GROUP BY ALL
