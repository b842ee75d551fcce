WITH accounts AS (SELECT * FROM $purchases WHERE id_pessoa IS NOT NULL)
SELECT * FROM $overall_scores
