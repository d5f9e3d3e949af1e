-- Child rows whose non-NULL key matches no parent.
SELECT 'encounters' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success, CAST(count(DISTINCT patient_id) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS orphan_keys FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'foreign_key' AS check_name, 'encounter_id->encounters' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) = 0 AS success, CAST(count(DISTINCT encounter_id) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS orphan_keys FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success, CAST(count(DISTINCT patient_id) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS orphan_keys FROM diagnoses
UNION ALL
SELECT 'patient_procedures' AS table_name, 'foreign_key' AS check_name, 'encounter_id->encounters' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) = 0 AS success, CAST(count(DISTINCT encounter_id) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS orphan_keys FROM patient_procedures
UNION ALL
SELECT 'patient_procedures' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success, CAST(count(DISTINCT patient_id) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS orphan_keys FROM patient_procedures
UNION ALL
SELECT 'medications' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success, CAST(count(DISTINCT patient_id) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS orphan_keys FROM medications
UNION ALL
SELECT 'lab_results' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success, CAST(count(DISTINCT patient_id) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS orphan_keys FROM lab_results
UNION ALL
SELECT 'claims' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success, CAST(count(DISTINCT patient_id) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS orphan_keys FROM claims
UNION ALL
SELECT 'claim_line_items' AS table_name, 'foreign_key' AS check_name, 'claim_id->claims' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL)) = 0 AS success, CAST(count(DISTINCT claim_id) FILTER (WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL)) AS BIGINT) AS orphan_keys FROM claim_line_items
UNION ALL
SELECT 'payer_rosters' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success, CAST(count(DISTINCT patient_id) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS orphan_keys FROM payer_rosters
