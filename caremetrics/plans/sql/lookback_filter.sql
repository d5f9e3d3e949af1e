-- Encounters admitted at or after midnight of 2024-12-31.
SELECT * FROM encounters WHERE admission_date >= TIMESTAMP '2024-12-31 00:00:00'
