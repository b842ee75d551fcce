SELECT * FROM $purchases WHERE id_pessoa IS NOT NULL AND day IS NOT NULL
