-- The enclosing query's `counted` rows with `n_null` / `n_rows` rounded half to even, in integers.
SELECT * EXCLUDE (units, twice_rest),
       (units + (twice_rest > n_rows OR (twice_rest = n_rows AND units % 2 = 1))::INT) / 10000 AS null_share
FROM (
    SELECT *, n_null * 10000 // nullif(n_rows, 0) AS units, 2 * (n_null * 10000 - units * n_rows) AS twice_rest
    FROM counted
)
