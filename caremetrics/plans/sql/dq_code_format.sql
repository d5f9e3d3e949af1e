-- Diagnosis codes not made of capital letters, digits and points.
SELECT 'diagnoses' AS table_name, 'code_format' AS check_name, 'diagnosis_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE diagnosis_code IS NOT NULL AND NOT regexp_full_match(diagnosis_code, '[A-Z0-9.]+\n?')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE diagnosis_code IS NOT NULL AND NOT regexp_full_match(diagnosis_code, '[A-Z0-9.]+\n?')) AS BIGINT) = 0 AS success FROM diagnoses
