-- Rows before and after collapsing repeated whole rows, and distinct ids, per table.
SELECT 'patients' AS table_name, CAST((SELECT count(*) FROM patients) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS rows_out, CAST((SELECT count(DISTINCT patient_id) FROM patients) AS BIGINT) AS ids_out
UNION ALL
SELECT 'encounters' AS table_name, CAST((SELECT count(*) FROM encounters) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS BIGINT) AS rows_out, CAST((SELECT count(DISTINCT encounter_id) FROM encounters) AS BIGINT) AS ids_out
UNION ALL
SELECT 'diagnoses' AS table_name, CAST((SELECT count(*) FROM diagnoses) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses)) AS BIGINT) AS rows_out, CAST((SELECT count(DISTINCT diagnosis_id) FROM diagnoses) AS BIGINT) AS ids_out
UNION ALL
SELECT 'patient_procedures' AS table_name, CAST((SELECT count(*) FROM patient_procedures) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM patient_procedures)) AS BIGINT) AS rows_out, CAST((SELECT count(DISTINCT procedure_id) FROM patient_procedures) AS BIGINT) AS ids_out
UNION ALL
SELECT 'medications' AS table_name, CAST((SELECT count(*) FROM medications) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM medications)) AS BIGINT) AS rows_out, CAST((SELECT count(DISTINCT medication_id) FROM medications) AS BIGINT) AS ids_out
UNION ALL
SELECT 'lab_results' AS table_name, CAST((SELECT count(*) FROM lab_results) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM lab_results)) AS BIGINT) AS rows_out, CAST((SELECT count(DISTINCT lab_result_id) FROM lab_results) AS BIGINT) AS ids_out
UNION ALL
SELECT 'claims' AS table_name, CAST((SELECT count(*) FROM claims) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM claims)) AS BIGINT) AS rows_out, CAST((SELECT count(DISTINCT claim_id) FROM claims) AS BIGINT) AS ids_out
UNION ALL
SELECT 'claim_line_items' AS table_name, CAST((SELECT count(*) FROM claim_line_items) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM claim_line_items)) AS BIGINT) AS rows_out, CAST((SELECT count(DISTINCT line_item_id) FROM claim_line_items) AS BIGINT) AS ids_out
UNION ALL
SELECT 'payer_rosters' AS table_name, CAST((SELECT count(*) FROM payer_rosters) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM payer_rosters)) AS BIGINT) AS rows_out, CAST((SELECT count(DISTINCT roster_id) FROM payer_rosters) AS BIGINT) AS ids_out
