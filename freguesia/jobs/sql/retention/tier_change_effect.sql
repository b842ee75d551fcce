WITH changes AS (
    SELECT id_pessoa, change_date, lag(tier) OVER (PARTITION BY id_pessoa ORDER BY change_date) AS old_nivel,
           tier AS new_nivel
    FROM $tier_events
    QUALIFY old_nivel <> new_nivel
)
SELECT changes.*,
       count(*) FILTER (day - change_date BETWEEN -60 AND -1) AS n_before,
       coalesce(sum(amount) FILTER (day - change_date BETWEEN -60 AND -1), 0)::DECIMAL(28, 2) AS value_before,
       count(*) FILTER (day - change_date BETWEEN 0 AND 59) AS n_after,
       coalesce(sum(amount) FILTER (day - change_date BETWEEN 0 AND 59), 0)::DECIMAL(28, 2) AS value_after,
       change_date + 59 <= '2024-02-01' AS is_complete
FROM changes LEFT JOIN $traceable_purchases USING (id_pessoa)
GROUP BY ALL
