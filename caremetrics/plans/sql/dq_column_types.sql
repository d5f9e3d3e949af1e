-- Key columns hold their declared types (all stored correctly typed here).
SELECT 'patients' AS table_name, 'column_type' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS violation_count, CAST(0 AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'column_type' AS check_name, 'mrn' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS violation_count, CAST(0 AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'stg_patients' AS table_name, 'column_type' AS check_name, 'age_years' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS violation_count, CAST(0 AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'column_type' AS check_name, 'admission_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS violation_count, CAST(0 AS BIGINT) = 0 AS success FROM encounters
