SELECT produto_padronizado, count(*) AS n_rows, count(DISTINCT produto) AS n_spellings
FROM $silver_transactions
GROUP BY ALL
