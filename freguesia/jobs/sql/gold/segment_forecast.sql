WITH RECURSIVE moves AS (SELECT * FROM $segment_moves JOIN $current_customers USING (id_pessoa)),
states AS (
    SELECT nivel_cliente, unnest(['Clientes VIP', 'Engajados', 'Em risco', 'Adormecidos']) AS state
    FROM (SELECT DISTINCT nivel_cliente FROM moves)
), chances AS (
    SELECT a.nivel_cliente, a.state AS origin, b.state AS target,
           if(count(m.origin) = 0, (a.state = b.state)::INT, count(*) FILTER (m.target = b.state) / count(*)) AS chance
    FROM states a
    JOIN states b ON b.nivel_cliente IS NOT DISTINCT FROM a.nivel_cliente
    LEFT JOIN moves m ON m.nivel_cliente IS NOT DISTINCT FROM a.nivel_cliente AND m.origin = a.state
    GROUP BY a.nivel_cliente, a.state, b.state
), projected (nivel_cliente, months_ahead, cluster_rfv, expected_buyers) AS (
    SELECT s.nivel_cliente, 0, state, count(m.target)::DOUBLE
    FROM states s
    LEFT JOIN moves m
           ON m.nivel_cliente IS NOT DISTINCT FROM s.nivel_cliente AND m.target = state AND ref_date = '2024-02-01'
    GROUP BY s.nivel_cliente, state
    UNION ALL
    SELECT p.nivel_cliente, months_ahead + 1, target, sum(expected_buyers * chance)
    FROM projected p JOIN chances c ON c.nivel_cliente IS NOT DISTINCT FROM p.nivel_cliente AND origin = cluster_rfv
    WHERE months_ahead < 12
    GROUP BY p.nivel_cliente, months_ahead, target
)
SELECT * FROM projected
