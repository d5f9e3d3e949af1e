-- Declared text lengths, DECIMAL(10,2) range and UUID form.
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'mrn' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(mrn) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(mrn) > 50) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'first_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'last_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'gender' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(gender) > 10) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(gender) > 10) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'race' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(race) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(race) > 50) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'max_length' AS check_name, 'ethnicity' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(ethnicity) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(ethnicity) > 50) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'encounter_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(encounter_type) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(encounter_type) > 50) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'facility_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(facility_id) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(facility_id) > 50) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'provider_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(provider_id) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(provider_id) > 50) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'max_length' AS check_name, 'primary_diagnosis_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(primary_diagnosis_code) > 20) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(primary_diagnosis_code) > 20) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'uuid_form' AS check_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(encounter_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(encounter_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'max_length' AS check_name, 'diagnosis_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(diagnosis_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(diagnosis_id) > 36) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'max_length' AS check_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'max_length' AS check_name, 'diagnosis_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(diagnosis_code) > 20) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(diagnosis_code) > 20) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'max_length' AS check_name, 'diagnosis_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(diagnosis_type) > 20) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(diagnosis_type) > 20) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'uuid_form' AS check_name, 'diagnosis_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(diagnosis_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(diagnosis_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'uuid_form' AS check_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(encounter_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(encounter_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'patient_procedures' AS table_name, 'max_length' AS check_name, 'procedure_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(procedure_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(procedure_id) > 36) AS BIGINT) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'patient_procedures' AS table_name, 'max_length' AS check_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(encounter_id) > 36) AS BIGINT) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'patient_procedures' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'patient_procedures' AS table_name, 'max_length' AS check_name, 'procedure_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(procedure_code) > 20) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(procedure_code) > 20) AS BIGINT) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'patient_procedures' AS table_name, 'max_length' AS check_name, 'provider_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(provider_id) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(provider_id) > 50) AS BIGINT) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'patient_procedures' AS table_name, 'uuid_form' AS check_name, 'procedure_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(procedure_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(procedure_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'patient_procedures' AS table_name, 'uuid_form' AS check_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(encounter_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(encounter_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'patient_procedures' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'medication_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(medication_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(medication_id) > 36) AS BIGINT) = 0 AS success FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) = 0 AS success FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'medication_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(medication_name) > 200) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(medication_name) > 200) AS BIGINT) = 0 AS success FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'medication_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(medication_code) > 20) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(medication_code) > 20) AS BIGINT) = 0 AS success FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'provider_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(provider_id) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(provider_id) > 50) AS BIGINT) = 0 AS success FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'max_length' AS check_name, 'dosage' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(dosage) > 100) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(dosage) > 100) AS BIGINT) = 0 AS success FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'uuid_form' AS check_name, 'medication_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(medication_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(medication_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM medications
UNION ALL
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'lab_result_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(lab_result_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(lab_result_id) > 36) AS BIGINT) = 0 AS success FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) = 0 AS success FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'lab_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(lab_code) > 20) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(lab_code) > 20) AS BIGINT) = 0 AS success FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'lab_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(lab_name) > 200) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(lab_name) > 200) AS BIGINT) = 0 AS success FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'result_value' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(result_value) > 200) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(result_value) > 200) AS BIGINT) = 0 AS success FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 'max_length' AS check_name, 'reference_range' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(reference_range) > 100) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(reference_range) > 100) AS BIGINT) = 0 AS success FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 'uuid_form' AS check_name, 'lab_result_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(lab_result_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(lab_result_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM lab_results
UNION ALL
SELECT 'lab_results' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM lab_results
UNION ALL
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'claim_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(claim_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(claim_id) > 36) AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'claim_number' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(claim_number) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(claim_number) > 50) AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'claim_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(claim_type) > 20) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(claim_type) > 20) AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'billing_provider_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(billing_provider_id) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(billing_provider_id) > 50) AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'max_length' AS check_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(status) > 20) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(status) > 20) AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'decimal_fits' AS check_name, 'total_charges' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE abs(total_charges) > 99999999.99) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE abs(total_charges) > 99999999.99) AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'decimal_fits' AS check_name, 'total_paid' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE abs(total_paid) > 99999999.99) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE abs(total_paid) > 99999999.99) AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'uuid_form' AS check_name, 'claim_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(claim_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(claim_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claim_line_items' AS table_name, 'max_length' AS check_name, 'line_item_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(line_item_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(line_item_id) > 36) AS BIGINT) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'claim_line_items' AS table_name, 'max_length' AS check_name, 'claim_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(claim_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(claim_id) > 36) AS BIGINT) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'claim_line_items' AS table_name, 'max_length' AS check_name, 'procedure_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(procedure_code) > 20) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(procedure_code) > 20) AS BIGINT) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'claim_line_items' AS table_name, 'max_length' AS check_name, 'diagnosis_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(diagnosis_code) > 20) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(diagnosis_code) > 20) AS BIGINT) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'claim_line_items' AS table_name, 'decimal_fits' AS check_name, 'unit_charge' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE abs(unit_charge) > 99999999.99) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE abs(unit_charge) > 99999999.99) AS BIGINT) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'claim_line_items' AS table_name, 'decimal_fits' AS check_name, 'total_charge' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE abs(total_charge) > 99999999.99) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE abs(total_charge) > 99999999.99) AS BIGINT) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'claim_line_items' AS table_name, 'uuid_form' AS check_name, 'line_item_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(line_item_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(line_item_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'claim_line_items' AS table_name, 'uuid_form' AS check_name, 'claim_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(claim_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(claim_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'roster_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(roster_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(roster_id) > 36) AS BIGINT) = 0 AS success FROM payer_rosters
UNION ALL
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(patient_id) > 36) AS BIGINT) = 0 AS success FROM payer_rosters
UNION ALL
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'payer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(payer_id) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(payer_id) > 50) AS BIGINT) = 0 AS success FROM payer_rosters
UNION ALL
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'payer_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(payer_name) > 200) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(payer_name) > 200) AS BIGINT) = 0 AS success FROM payer_rosters
UNION ALL
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'member_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(member_id) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(member_id) > 50) AS BIGINT) = 0 AS success FROM payer_rosters
UNION ALL
SELECT 'payer_rosters' AS table_name, 'max_length' AS check_name, 'plan_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE length(plan_type) > 50) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE length(plan_type) > 50) AS BIGINT) = 0 AS success FROM payer_rosters
UNION ALL
SELECT 'payer_rosters' AS table_name, 'uuid_form' AS check_name, 'roster_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(roster_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(roster_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM payer_rosters
UNION ALL
SELECT 'payer_rosters' AS table_name, 'uuid_form' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE NOT regexp_full_match(patient_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS BIGINT) = 0 AS success FROM payer_rosters
