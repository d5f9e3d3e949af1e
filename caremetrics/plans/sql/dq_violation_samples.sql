-- For each failing check, its first ten offending keys in binary text order, NULL first.
WITH offending AS (
SELECT 'patients' AS table_name, 'not_null' AS check_name, 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE patient_id IS NULL
UNION
SELECT 'patients' AS table_name, 'not_null' AS check_name, 'mrn' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE mrn IS NULL
UNION
SELECT 'patients' AS table_name, 'not_null' AS check_name, 'first_name' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE first_name IS NULL
UNION
SELECT 'patients' AS table_name, 'not_null' AS check_name, 'last_name' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE last_name IS NULL
UNION
SELECT 'patients' AS table_name, 'not_null' AS check_name, 'date_of_birth' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE date_of_birth IS NULL
UNION
SELECT 'patients' AS table_name, 'birth_date_range' AS check_name, 'date_of_birth' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE (date_of_birth < DATE '1900-01-01' OR date_of_birth > DATE '2025-12-31')
UNION
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE length(patient_id) > 36
UNION
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'mrn' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE length(mrn) > 50
UNION
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'first_name' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE length(first_name) > 100
UNION
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'last_name' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE length(last_name) > 100
UNION
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'gender' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE length(gender) > 10
UNION
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'race' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE length(race) > 50
UNION
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'ethnicity' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE length(ethnicity) > 50
UNION
SELECT 'patients' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'encounters' AS table_name, 'not_null' AS check_name, 'encounter_id' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE encounter_id IS NULL
UNION
SELECT 'encounters' AS table_name, 'not_null' AS check_name, 'patient_id' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE patient_id IS NULL
UNION
SELECT 'stg_encounters' AS table_name, 'value_range' AS check_name, 'length_of_stay_days' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE ((epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 < 0 OR (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 > 365)
UNION
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'encounter_id' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE length(encounter_id) > 36
UNION
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE length(patient_id) > 36
UNION
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'encounter_type' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE length(encounter_type) > 50
UNION
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'facility_id' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE length(facility_id) > 50
UNION
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'provider_id' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE length(provider_id) > 50
UNION
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'primary_diagnosis_code' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE length(primary_diagnosis_code) > 20
UNION
SELECT 'encounters' AS table_name, 'uuid_form' AS check_name, 'encounter_id' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE NOT regexp_full_match(encounter_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'encounters' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'diagnoses' AS table_name, 'not_null' AS check_name, 'diagnosis_id' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE diagnosis_id IS NULL
UNION
SELECT 'diagnoses' AS table_name, 'not_null' AS check_name, 'patient_id' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE patient_id IS NULL
UNION
SELECT 'diagnoses' AS table_name, 'not_null' AS check_name, 'diagnosis_code' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE diagnosis_code IS NULL
UNION
SELECT 'diagnoses' AS table_name, 'code_format' AS check_name, 'diagnosis_code' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE NOT regexp_full_match(diagnosis_code, '[A-Z0-9.]+\n?')
UNION
SELECT 'diagnoses' AS table_name, 'max_length' AS check_name, 'diagnosis_id' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE length(diagnosis_id) > 36
UNION
SELECT 'diagnoses' AS table_name, 'max_length' AS check_name, 'encounter_id' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE length(encounter_id) > 36
UNION
SELECT 'diagnoses' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE length(patient_id) > 36
UNION
SELECT 'diagnoses' AS table_name, 'max_length' AS check_name, 'diagnosis_code' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE length(diagnosis_code) > 20
UNION
SELECT 'diagnoses' AS table_name, 'max_length' AS check_name, 'diagnosis_type' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE length(diagnosis_type) > 20
UNION
SELECT 'diagnoses' AS table_name, 'uuid_form' AS check_name, 'diagnosis_id' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE NOT regexp_full_match(diagnosis_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'diagnoses' AS table_name, 'uuid_form' AS check_name, 'encounter_id' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE NOT regexp_full_match(encounter_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'diagnoses' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'patient_procedures' AS table_name, 'max_length' AS check_name, 'procedure_id' AS column_name, CAST(procedure_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE length(procedure_id) > 36
UNION
SELECT 'patient_procedures' AS table_name, 'max_length' AS check_name, 'encounter_id' AS column_name, CAST(procedure_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE length(encounter_id) > 36
UNION
SELECT 'patient_procedures' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(procedure_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE length(patient_id) > 36
UNION
SELECT 'patient_procedures' AS table_name, 'max_length' AS check_name, 'procedure_code' AS column_name, CAST(procedure_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE length(procedure_code) > 20
UNION
SELECT 'patient_procedures' AS table_name, 'max_length' AS check_name, 'provider_id' AS column_name, CAST(procedure_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE length(provider_id) > 50
UNION
SELECT 'patient_procedures' AS table_name, 'uuid_form' AS check_name, 'procedure_id' AS column_name, CAST(procedure_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE NOT regexp_full_match(procedure_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'patient_procedures' AS table_name, 'uuid_form' AS check_name, 'encounter_id' AS column_name, CAST(procedure_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE NOT regexp_full_match(encounter_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'patient_procedures' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(procedure_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'medication_id' AS column_name, CAST(medication_id AS VARCHAR) AS sample_key FROM medications WHERE length(medication_id) > 36
UNION
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(medication_id AS VARCHAR) AS sample_key FROM medications WHERE length(patient_id) > 36
UNION
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'medication_name' AS column_name, CAST(medication_id AS VARCHAR) AS sample_key FROM medications WHERE length(medication_name) > 200
UNION
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'medication_code' AS column_name, CAST(medication_id AS VARCHAR) AS sample_key FROM medications WHERE length(medication_code) > 20
UNION
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'provider_id' AS column_name, CAST(medication_id AS VARCHAR) AS sample_key FROM medications WHERE length(provider_id) > 50
UNION
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'dosage' AS column_name, CAST(medication_id AS VARCHAR) AS sample_key FROM medications WHERE length(dosage) > 100
UNION
SELECT 'medications' AS table_name, 'uuid_form' AS check_name, 'medication_id' AS column_name, CAST(medication_id AS VARCHAR) AS sample_key FROM medications WHERE NOT regexp_full_match(medication_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'medications' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(medication_id AS VARCHAR) AS sample_key FROM medications WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'lab_result_id' AS column_name, CAST(lab_result_id AS VARCHAR) AS sample_key FROM lab_results WHERE length(lab_result_id) > 36
UNION
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(lab_result_id AS VARCHAR) AS sample_key FROM lab_results WHERE length(patient_id) > 36
UNION
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'lab_code' AS column_name, CAST(lab_result_id AS VARCHAR) AS sample_key FROM lab_results WHERE length(lab_code) > 20
UNION
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'lab_name' AS column_name, CAST(lab_result_id AS VARCHAR) AS sample_key FROM lab_results WHERE length(lab_name) > 200
UNION
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'result_value' AS column_name, CAST(lab_result_id AS VARCHAR) AS sample_key FROM lab_results WHERE length(result_value) > 200
UNION
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'reference_range' AS column_name, CAST(lab_result_id AS VARCHAR) AS sample_key FROM lab_results WHERE length(reference_range) > 100
UNION
SELECT 'lab_results' AS table_name, 'uuid_form' AS check_name, 'lab_result_id' AS column_name, CAST(lab_result_id AS VARCHAR) AS sample_key FROM lab_results WHERE NOT regexp_full_match(lab_result_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'lab_results' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(lab_result_id AS VARCHAR) AS sample_key FROM lab_results WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'claim_id' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE length(claim_id) > 36
UNION
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE length(patient_id) > 36
UNION
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'claim_number' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE length(claim_number) > 50
UNION
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'claim_type' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE length(claim_type) > 20
UNION
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'billing_provider_id' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE length(billing_provider_id) > 50
UNION
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'status' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE length(status) > 20
UNION
SELECT 'claims' AS table_name, 'decimal_fits' AS check_name, 'total_charges' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE abs(total_charges) > 99999999.99
UNION
SELECT 'claims' AS table_name, 'decimal_fits' AS check_name, 'total_paid' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE abs(total_paid) > 99999999.99
UNION
SELECT 'claims' AS table_name, 'uuid_form' AS check_name, 'claim_id' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE NOT regexp_full_match(claim_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'claims' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'claim_line_items' AS table_name, 'max_length' AS check_name, 'line_item_id' AS column_name, CAST(line_item_id AS VARCHAR) AS sample_key FROM claim_line_items WHERE length(line_item_id) > 36
UNION
SELECT 'claim_line_items' AS table_name, 'max_length' AS check_name, 'claim_id' AS column_name, CAST(line_item_id AS VARCHAR) AS sample_key FROM claim_line_items WHERE length(claim_id) > 36
UNION
SELECT 'claim_line_items' AS table_name, 'max_length' AS check_name, 'procedure_code' AS column_name, CAST(line_item_id AS VARCHAR) AS sample_key FROM claim_line_items WHERE length(procedure_code) > 20
UNION
SELECT 'claim_line_items' AS table_name, 'max_length' AS check_name, 'diagnosis_code' AS column_name, CAST(line_item_id AS VARCHAR) AS sample_key FROM claim_line_items WHERE length(diagnosis_code) > 20
UNION
SELECT 'claim_line_items' AS table_name, 'decimal_fits' AS check_name, 'unit_charge' AS column_name, CAST(line_item_id AS VARCHAR) AS sample_key FROM claim_line_items WHERE abs(unit_charge) > 99999999.99
UNION
SELECT 'claim_line_items' AS table_name, 'decimal_fits' AS check_name, 'total_charge' AS column_name, CAST(line_item_id AS VARCHAR) AS sample_key FROM claim_line_items WHERE abs(total_charge) > 99999999.99
UNION
SELECT 'claim_line_items' AS table_name, 'uuid_form' AS check_name, 'line_item_id' AS column_name, CAST(line_item_id AS VARCHAR) AS sample_key FROM claim_line_items WHERE NOT regexp_full_match(line_item_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'claim_line_items' AS table_name, 'uuid_form' AS check_name, 'claim_id' AS column_name, CAST(line_item_id AS VARCHAR) AS sample_key FROM claim_line_items WHERE NOT regexp_full_match(claim_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'roster_id' AS column_name, CAST(roster_id AS VARCHAR) AS sample_key FROM payer_rosters WHERE length(roster_id) > 36
UNION
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(roster_id AS VARCHAR) AS sample_key FROM payer_rosters WHERE length(patient_id) > 36
UNION
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'payer_id' AS column_name, CAST(roster_id AS VARCHAR) AS sample_key FROM payer_rosters WHERE length(payer_id) > 50
UNION
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'payer_name' AS column_name, CAST(roster_id AS VARCHAR) AS sample_key FROM payer_rosters WHERE length(payer_name) > 200
UNION
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'member_id' AS column_name, CAST(roster_id AS VARCHAR) AS sample_key FROM payer_rosters WHERE length(member_id) > 50
UNION
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'plan_type' AS column_name, CAST(roster_id AS VARCHAR) AS sample_key FROM payer_rosters WHERE length(plan_type) > 50
UNION
SELECT 'payer_rosters' AS table_name, 'uuid_form' AS check_name, 'roster_id' AS column_name, CAST(roster_id AS VARCHAR) AS sample_key FROM payer_rosters WHERE NOT regexp_full_match(roster_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'payer_rosters' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(roster_id AS VARCHAR) AS sample_key FROM payer_rosters WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION
SELECT 'patients' AS table_name, 'unique_key' AS check_name, 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE (patient_id IS NULL OR patient_id IN (SELECT patient_id FROM patients GROUP BY patient_id HAVING count(*) > 1))
UNION
SELECT 'encounters' AS table_name, 'unique_key' AS check_name, 'encounter_id' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM encounters WHERE (encounter_id IS NULL OR encounter_id IN (SELECT encounter_id FROM encounters GROUP BY encounter_id HAVING count(*) > 1))
UNION
SELECT 'diagnoses' AS table_name, 'unique_key' AS check_name, 'diagnosis_id' AS column_name, CAST(diagnosis_id AS VARCHAR) AS sample_key FROM diagnoses WHERE (diagnosis_id IS NULL OR diagnosis_id IN (SELECT diagnosis_id FROM diagnoses GROUP BY diagnosis_id HAVING count(*) > 1))
UNION
SELECT 'patient_procedures' AS table_name, 'unique_key' AS check_name, 'procedure_id' AS column_name, CAST(procedure_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE (procedure_id IS NULL OR procedure_id IN (SELECT procedure_id FROM patient_procedures GROUP BY procedure_id HAVING count(*) > 1))
UNION
SELECT 'medications' AS table_name, 'unique_key' AS check_name, 'medication_id' AS column_name, CAST(medication_id AS VARCHAR) AS sample_key FROM medications WHERE (medication_id IS NULL OR medication_id IN (SELECT medication_id FROM medications GROUP BY medication_id HAVING count(*) > 1))
UNION
SELECT 'lab_results' AS table_name, 'unique_key' AS check_name, 'lab_result_id' AS column_name, CAST(lab_result_id AS VARCHAR) AS sample_key FROM lab_results WHERE (lab_result_id IS NULL OR lab_result_id IN (SELECT lab_result_id FROM lab_results GROUP BY lab_result_id HAVING count(*) > 1))
UNION
SELECT 'claims' AS table_name, 'unique_key' AS check_name, 'claim_id' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claims WHERE (claim_id IS NULL OR claim_id IN (SELECT claim_id FROM claims GROUP BY claim_id HAVING count(*) > 1))
UNION
SELECT 'claim_line_items' AS table_name, 'unique_key' AS check_name, 'line_item_id' AS column_name, CAST(line_item_id AS VARCHAR) AS sample_key FROM claim_line_items WHERE (line_item_id IS NULL OR line_item_id IN (SELECT line_item_id FROM claim_line_items GROUP BY line_item_id HAVING count(*) > 1))
UNION
SELECT 'payer_rosters' AS table_name, 'unique_key' AS check_name, 'roster_id' AS column_name, CAST(roster_id AS VARCHAR) AS sample_key FROM payer_rosters WHERE (roster_id IS NULL OR roster_id IN (SELECT roster_id FROM payer_rosters GROUP BY roster_id HAVING count(*) > 1))
UNION
SELECT 'patients' AS table_name, 'unique_key' AS check_name, 'mrn' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patients WHERE (mrn IS NULL OR mrn IN (SELECT mrn FROM patients GROUP BY mrn HAVING count(*) > 1))
UNION
SELECT 'encounters' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM encounters WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION
SELECT 'diagnoses' AS table_name, 'foreign_key' AS check_name, 'encounter_id->encounters' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM diagnoses WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
UNION
SELECT 'diagnoses' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM diagnoses WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION
SELECT 'patient_procedures' AS table_name, 'foreign_key' AS check_name, 'encounter_id->encounters' AS column_name, CAST(encounter_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
UNION
SELECT 'patient_procedures' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM patient_procedures WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION
SELECT 'medications' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM medications WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION
SELECT 'lab_results' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM lab_results WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION
SELECT 'claims' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM claims WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION
SELECT 'claim_line_items' AS table_name, 'foreign_key' AS check_name, 'claim_id->claims' AS column_name, CAST(claim_id AS VARCHAR) AS sample_key FROM claim_line_items WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL)
UNION
SELECT 'payer_rosters' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM payer_rosters WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION
SELECT 'encounters' AS table_name, 'orphan_parent' AS check_name, 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS sample_key FROM encounters WHERE (patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL))
)
SELECT table_name, check_name, column_name, CAST(rank AS INTEGER) AS rank, sample_key FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, check_name, column_name
                               ORDER BY sample_key ASC NULLS FIRST) AS rank
  FROM offending)
WHERE rank <= 10
