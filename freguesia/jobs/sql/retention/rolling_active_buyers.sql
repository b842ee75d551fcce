WITH active AS (
    SELECT day + later::INT AS window_end, id_pessoa, bool_or(is_vale) AS vale, bool_or(is_recarga) AS recarga
    FROM $traceable_purchases, range(30) AS offsets (later)
    GROUP BY ALL
)
SELECT window_end, count(*) AS n_active, count(*) FILTER (vale) AS n_vale, count(*) FILTER (recarga) AS n_recarga,
       count(*) FILTER (vale AND recarga) AS n_both
FROM active
GROUP BY ALL
