SELECT *, n_buyers / sum(n_buyers) OVER (PARTITION BY ref_date, from_cluster) AS move_share
FROM (
    SELECT ref_date, coalesce(origin, 'Inativos') AS from_cluster, target AS to_cluster, count(*) AS n_buyers
    FROM $segment_moves
    WHERE ref_date >= '2023-03-01'
    GROUP BY ALL
)
