-- NULL and surplus copies of each primary key and of the medical record number.
SELECT 'patients' AS table_name, 'unique_key' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT patient_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT patient_id) = 0 AS success, CAST((SELECT count(*) FROM (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'unique_key' AS check_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT encounter_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT encounter_id) = 0 AS success, CAST((SELECT count(*) FROM (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'unique_key' AS check_name, 'diagnosis_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT diagnosis_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT diagnosis_id) = 0 AS success, CAST((SELECT count(*) FROM (SELECT diagnosis_id FROM diagnoses WHERE diagnosis_id IS NOT NULL GROUP BY diagnosis_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM diagnoses
UNION ALL
SELECT 'patient_procedures' AS table_name, 'unique_key' AS check_name, 'procedure_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT procedure_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT procedure_id) = 0 AS success, CAST((SELECT count(*) FROM (SELECT procedure_id FROM patient_procedures WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM patient_procedures
UNION ALL
SELECT 'medications' AS table_name, 'unique_key' AS check_name, 'medication_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT medication_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT medication_id) = 0 AS success, CAST((SELECT count(*) FROM (SELECT medication_id FROM medications WHERE medication_id IS NOT NULL GROUP BY medication_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM medications
UNION ALL
SELECT 'lab_results' AS table_name, 'unique_key' AS check_name, 'lab_result_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT lab_result_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT lab_result_id) = 0 AS success, CAST((SELECT count(*) FROM (SELECT lab_result_id FROM lab_results WHERE lab_result_id IS NOT NULL GROUP BY lab_result_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM lab_results
UNION ALL
SELECT 'claims' AS table_name, 'unique_key' AS check_name, 'claim_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT claim_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT claim_id) = 0 AS success, CAST((SELECT count(*) FROM (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM claims
UNION ALL
SELECT 'claim_line_items' AS table_name, 'unique_key' AS check_name, 'line_item_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT line_item_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT line_item_id) = 0 AS success, CAST((SELECT count(*) FROM (SELECT line_item_id FROM claim_line_items WHERE line_item_id IS NOT NULL GROUP BY line_item_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM claim_line_items
UNION ALL
SELECT 'payer_rosters' AS table_name, 'unique_key' AS check_name, 'roster_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT roster_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT roster_id) = 0 AS success, CAST((SELECT count(*) FROM (SELECT roster_id FROM payer_rosters WHERE roster_id IS NOT NULL GROUP BY roster_id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM payer_rosters
UNION ALL
SELECT 'patients' AS table_name, 'unique_key' AS check_name, 'mrn' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT mrn) AS BIGINT) AS violation_count, count(*) - count(DISTINCT mrn) = 0 AS success, CAST((SELECT count(*) FROM (SELECT mrn FROM patients WHERE mrn IS NOT NULL GROUP BY mrn HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM patients
