WITH firsts AS (
    SELECT min(day) FILTER (is_vale) AS began, min(day) FILTER (is_recarga) AS adopted
    FROM $traceable_purchases
    WHERE day <= '2024-02-01'
    GROUP BY id_pessoa
), durations AS (
    SELECT (coalesce(adopted, DATE '2024-02-01') - began)::INT AS duration_days, count(adopted) AS n_adopted,
           count(*) - count(adopted) AS n_censored
    FROM firsts
    WHERE began IS NOT NULL AND (adopted IS NULL OR adopted > began)
    GROUP BY ALL
), risks AS (
    SELECT duration_days,
           (SELECT sum(n_adopted + n_censored)::BIGINT FROM durations WHERE duration_days >= d.duration_days)
               AS n_at_risk,
           n_adopted, n_censored
    FROM durations d
)
SELECT *, product(1 - n_adopted / n_at_risk) OVER (ORDER BY duration_days) AS survival FROM risks
