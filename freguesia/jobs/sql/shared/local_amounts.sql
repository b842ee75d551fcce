-- Every transaction row with `local_amount`: its lost amount read in Brazilian notation, if it is in that.
WITH parts AS (
    SELECT *, amount_text LIKE '(%)' AS is_bracketed,
           regexp_replace(if(is_bracketed, '-' || amount_text[2:-2], amount_text), '^(-?)R\x24[\t\p{Zs}]*', '\1') AS bare
    FROM $ledger_rows
)
SELECT *, try_cast(CASE WHEN valor_transacao IS NOT NULL THEN NULL
                        WHEN regexp_full_match(bare, '-?\d+(\.\d{1,2})?') THEN bare
                        WHEN regexp_full_match(bare, '-?(\d+|\d{1,3}(\.\d{3})+),\d{1,2}')
                        THEN replace(replace(bare, '.', ''), ',', '.') END AS DECIMAL(18, 2)) AS local_amount
FROM parts
