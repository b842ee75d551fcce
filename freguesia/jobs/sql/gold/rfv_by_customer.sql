WITH accounts AS (SELECT * FROM $current_customers LEFT JOIN $purchases USING (id_pessoa))
SELECT * FROM $overall_scores
