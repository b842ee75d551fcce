-- Scores and segment for the `recency`, `frequency` and `value` of the enclosing query's `measures`.
SELECT *,
       CASE WHEN recency <= 30 THEN 5 WHEN recency <= 60 THEN 4 WHEN recency <= 120 THEN 3
            WHEN recency <= 240 THEN 2 ELSE 1 END AS r,
       CASE WHEN frequency >= 10 THEN 5 WHEN frequency >= 6 THEN 4 WHEN frequency >= 3 THEN 3
            WHEN frequency >= 1 THEN 2 ELSE 1 END AS f,
       CASE WHEN value >= 1000 THEN 5 WHEN value >= 500 THEN 4 WHEN value >= 200 THEN 3
            WHEN value >= 50 THEN 2 ELSE 1 END AS v,
       r + f + v AS rfv,
       CASE WHEN rfv >= 13 THEN 'Clientes VIP' WHEN rfv >= 10 THEN 'Engajados' WHEN rfv >= 7 THEN 'Em risco'
            WHEN rfv >= 4 THEN 'Adormecidos' ELSE 'Inativos' END AS segment
FROM measures
