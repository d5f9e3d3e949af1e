-- Parents first: each table's broken constraints, then its stored rows.
WITH broken_patients AS (
    SELECT DISTINCT patient_id AS row_id, c.column_name, c.reason
    FROM patients t, LATERAL (VALUES
        ('patient_id', 'max_length', length(patient_id) > 36), 
        ('mrn', 'max_length', length(mrn) > 50), 
        ('first_name', 'max_length', length(first_name) > 100), 
        ('last_name', 'max_length', length(last_name) > 100), 
        ('gender', 'max_length', length(gender) > 10), 
        ('race', 'max_length', length(race) > 50), 
        ('ethnicity', 'max_length', length(ethnicity) > 50),
        ('mrn', 'unique_key', EXISTS (
            SELECT 1 FROM patients o WHERE o.mrn = t.mrn AND o.patient_id <> t.patient_id
              AND (coalesce(o.created_at, 'infinity'), o.patient_id) < (coalesce(t.created_at, 'infinity'), t.patient_id)))
    ) c(column_name, reason, violated)
    WHERE c.violated
), stored_patients AS (
    SELECT DISTINCT patient_id FROM patients WHERE patient_id NOT IN (SELECT row_id FROM broken_patients)
), broken_encounters AS (
    SELECT DISTINCT encounter_id AS row_id, c.column_name, c.reason
    FROM encounters t, LATERAL (VALUES
        ('encounter_id', 'max_length', length(encounter_id) > 36), 
        ('patient_id', 'max_length', length(patient_id) > 36), 
        ('encounter_type', 'max_length', length(encounter_type) > 50), 
        ('facility_id', 'max_length', length(facility_id) > 50), 
        ('provider_id', 'max_length', length(provider_id) > 50), 
        ('primary_diagnosis_code', 'max_length', length(primary_diagnosis_code) > 20),
        ('patient_id', 'foreign_key', patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stored_patients))
    ) c(column_name, reason, violated)
    WHERE c.violated
), stored_encounters AS (
    SELECT DISTINCT encounter_id FROM encounters WHERE encounter_id NOT IN (SELECT row_id FROM broken_encounters)
), broken_diagnoses AS (
    SELECT DISTINCT diagnosis_id AS row_id, c.column_name, c.reason
    FROM diagnoses t, LATERAL (VALUES
        ('diagnosis_id', 'max_length', length(diagnosis_id) > 36), 
        ('encounter_id', 'max_length', length(encounter_id) > 36), 
        ('patient_id', 'max_length', length(patient_id) > 36), 
        ('diagnosis_code', 'max_length', length(diagnosis_code) > 20), 
        ('diagnosis_type', 'max_length', length(diagnosis_type) > 20),
        ('encounter_id', 'foreign_key', encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM stored_encounters)),
        ('patient_id', 'foreign_key', patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stored_patients))
    ) c(column_name, reason, violated)
    WHERE c.violated
), broken_patient_procedures AS (
    SELECT DISTINCT procedure_id AS row_id, c.column_name, c.reason
    FROM patient_procedures t, LATERAL (VALUES
        ('procedure_id', 'max_length', length(procedure_id) > 36), 
        ('encounter_id', 'max_length', length(encounter_id) > 36), 
        ('patient_id', 'max_length', length(patient_id) > 36), 
        ('procedure_code', 'max_length', length(procedure_code) > 20), 
        ('provider_id', 'max_length', length(provider_id) > 50),
        ('encounter_id', 'foreign_key', encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM stored_encounters)),
        ('patient_id', 'foreign_key', patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stored_patients))
    ) c(column_name, reason, violated)
    WHERE c.violated
), broken_medications AS (
    SELECT DISTINCT medication_id AS row_id, c.column_name, c.reason
    FROM medications t, LATERAL (VALUES
        ('medication_id', 'max_length', length(medication_id) > 36), 
        ('patient_id', 'max_length', length(patient_id) > 36), 
        ('medication_name', 'max_length', length(medication_name) > 200), 
        ('medication_code', 'max_length', length(medication_code) > 20), 
        ('provider_id', 'max_length', length(provider_id) > 50), 
        ('dosage', 'max_length', length(dosage) > 100),
        ('patient_id', 'foreign_key', patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stored_patients))
    ) c(column_name, reason, violated)
    WHERE c.violated
), broken_lab_results AS (
    SELECT DISTINCT lab_result_id AS row_id, c.column_name, c.reason
    FROM lab_results t, LATERAL (VALUES
        ('lab_result_id', 'max_length', length(lab_result_id) > 36), 
        ('patient_id', 'max_length', length(patient_id) > 36), 
        ('lab_code', 'max_length', length(lab_code) > 20), 
        ('lab_name', 'max_length', length(lab_name) > 200), 
        ('result_value', 'max_length', length(result_value) > 200), 
        ('reference_range', 'max_length', length(reference_range) > 100),
        ('patient_id', 'foreign_key', patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stored_patients))
    ) c(column_name, reason, violated)
    WHERE c.violated
), broken_claims AS (
    SELECT DISTINCT claim_id AS row_id, c.column_name, c.reason
    FROM claims t, LATERAL (VALUES
        ('claim_id', 'max_length', length(claim_id) > 36), 
        ('patient_id', 'max_length', length(patient_id) > 36), 
        ('claim_number', 'max_length', length(claim_number) > 50), 
        ('claim_type', 'max_length', length(claim_type) > 20), 
        ('billing_provider_id', 'max_length', length(billing_provider_id) > 50), 
        ('status', 'max_length', length(status) > 20),
        ('total_charges', 'decimal_fits', abs(total_charges) > 99999999.99),
        ('total_paid', 'decimal_fits', abs(total_paid) > 99999999.99),
        ('patient_id', 'foreign_key', patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stored_patients))
    ) c(column_name, reason, violated)
    WHERE c.violated
), stored_claims AS (
    SELECT DISTINCT claim_id FROM claims WHERE claim_id NOT IN (SELECT row_id FROM broken_claims)
), broken_claim_line_items AS (
    SELECT DISTINCT line_item_id AS row_id, c.column_name, c.reason
    FROM claim_line_items t, LATERAL (VALUES
        ('line_item_id', 'max_length', length(line_item_id) > 36), 
        ('claim_id', 'max_length', length(claim_id) > 36), 
        ('procedure_code', 'max_length', length(procedure_code) > 20), 
        ('diagnosis_code', 'max_length', length(diagnosis_code) > 20),
        ('unit_charge', 'decimal_fits', abs(unit_charge) > 99999999.99),
        ('total_charge', 'decimal_fits', abs(total_charge) > 99999999.99),
        ('claim_id', 'foreign_key', claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM stored_claims))
    ) c(column_name, reason, violated)
    WHERE c.violated
), broken_payer_rosters AS (
    SELECT DISTINCT roster_id AS row_id, c.column_name, c.reason
    FROM payer_rosters t, LATERAL (VALUES
        ('roster_id', 'max_length', length(roster_id) > 36), 
        ('patient_id', 'max_length', length(patient_id) > 36), 
        ('payer_id', 'max_length', length(payer_id) > 50), 
        ('payer_name', 'max_length', length(payer_name) > 200), 
        ('member_id', 'max_length', length(member_id) > 50), 
        ('plan_type', 'max_length', length(plan_type) > 50),
        ('patient_id', 'foreign_key', patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stored_patients))
    ) c(column_name, reason, violated)
    WHERE c.violated
)
SELECT 'patients' AS table_name, row_id, column_name, reason FROM broken_patients
UNION ALL
SELECT 'encounters' AS table_name, row_id, column_name, reason FROM broken_encounters
UNION ALL
SELECT 'diagnoses' AS table_name, row_id, column_name, reason FROM broken_diagnoses
UNION ALL
SELECT 'patient_procedures' AS table_name, row_id, column_name, reason FROM broken_patient_procedures
UNION ALL
SELECT 'medications' AS table_name, row_id, column_name, reason FROM broken_medications
UNION ALL
SELECT 'lab_results' AS table_name, row_id, column_name, reason FROM broken_lab_results
UNION ALL
SELECT 'claims' AS table_name, row_id, column_name, reason FROM broken_claims
UNION ALL
SELECT 'claim_line_items' AS table_name, row_id, column_name, reason FROM broken_claim_line_items
UNION ALL
SELECT 'payer_rosters' AS table_name, row_id, column_name, reason FROM broken_payer_rosters
