SELECT TIMESTAMP '2024-06-15' AS date_created, * FROM $write_flat
