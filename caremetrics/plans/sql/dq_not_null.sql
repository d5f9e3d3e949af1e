-- NULL counts of the required columns.
SELECT 'patients' AS table_name, 'not_null' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'not_null' AS check_name, 'mrn' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE mrn IS NULL) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE mrn IS NULL) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'not_null' AS check_name, 'first_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'not_null' AS check_name, 'last_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'not_null' AS check_name, 'date_of_birth' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE date_of_birth IS NULL) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE date_of_birth IS NULL) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'not_null' AS check_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'not_null' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'not_null' AS check_name, 'diagnosis_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE diagnosis_id IS NULL) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE diagnosis_id IS NULL) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'not_null' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'not_null' AS check_name, 'diagnosis_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE diagnosis_code IS NULL) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE diagnosis_code IS NULL) AS BIGINT) = 0 AS success FROM diagnoses
