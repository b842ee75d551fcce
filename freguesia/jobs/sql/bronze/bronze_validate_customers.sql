SELECT file_id, id_pessoa, cidade, nivel_cliente, data_alteracao_nivel, ingest_date
FROM $validated_rows
WHERE dataset = 'clientes' AND is_newest
