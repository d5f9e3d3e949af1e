-- Birth dates outside 1900-01-01 to 2025-12-31, with the date bounds.
SELECT 'patients' AS table_name, 'birth_date_range' AS check_name, 'date_of_birth' AS column_name,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE date_of_birth < DATE '1900-01-01' OR date_of_birth > DATE '2025-12-31') AS BIGINT) AS violation_count,
       count(*) FILTER (WHERE date_of_birth < DATE '1900-01-01' OR date_of_birth > DATE '2025-12-31') = 0 AS success,
       min(date_of_birth) AS min_birth_date, max(date_of_birth) AS max_birth_date
FROM patients
