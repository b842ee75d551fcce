-- The transaction rows that survive cleaning, with their product and its score.
WITH kept AS (SELECT * FROM $ledger_rows WHERE NOT is_empty),
lines AS $product_lines,
spellings AS (SELECT produto AS spelling FROM kept)
SELECT kept.*, m.name AS produto_padronizado, m.score AS match_score
FROM kept JOIN $matched_spellings m ON m.spelling IS NOT DISTINCT FROM produto
