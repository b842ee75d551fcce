WITH codes AS (
    SELECT num_loja, count(*) AS n_rows, sum(greatest(valor_transacao, 0))::DECIMAL(28, 2) AS purchase_value,
           if(regexp_full_match(num_loja, '\d+(\.0*)?'), try_cast(split_part(num_loja, '.', 1) AS HUGEINT)::VARCHAR,
              upper(num_loja)) AS store
    FROM $ledger_rows
    WHERE NOT is_empty
    GROUP BY num_loja
)
SELECT num_loja,
       (SELECT other.num_loja FROM codes other WHERE other.store = codes.store
        ORDER BY if(regexp_full_match(other.num_loja, '\d+'), len(other.num_loja), 0) DESC,
                 other.n_rows DESC, other.num_loja LIMIT 1) AS standard_code,
       n_rows, purchase_value
FROM codes
