SELECT produto, produto_padronizado, match_score, match_score >= 80 AS matched, count(*) AS n_rows,
       coalesce(sum(valor_transacao) FILTER (valor_transacao > 0), 0)::DECIMAL(28, 2) AS purchase_value
FROM $matched_ledger
GROUP BY ALL
