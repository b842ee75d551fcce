SELECT t.*, c.id_pessoa IS NULL AS is_orphan
FROM $silver_transactions t LEFT JOIN $current_customers c ON c.id_pessoa = t.id_pessoa
