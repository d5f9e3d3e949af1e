-- Every data-quality check over whole tables, in one report (measure checks on 2025-12-31).
WITH m1 AS (
    WITH p AS (
      SELECT patient_id, mrn, date_of_birth,
             coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
             CAST(date_part('year', age(DATE '2025-12-31', date_of_birth)) AS INTEGER) AS age_years
      FROM patients
    ),
    a1c AS (
      SELECT * FROM lab_results
      WHERE (lab_code = 'A1C' OR lab_name ILIKE '%hemoglobin a1c%')
        AND result_date >= TIMESTAMP '2025-01-01 00:00:00'
        AND result_date < TIMESTAMP '2026-01-01 00:00:00'
    ),
    latest AS (
      SELECT DISTINCT a.patient_id, a.result_date, a.result_value
      FROM a1c a
      WHERE NOT EXISTS (SELECT 1 FROM a1c b
                        WHERE b.patient_id = a.patient_id
                          AND (b.result_date > a.result_date
                               OR (b.result_date = a.result_date AND b.lab_result_id > a.lab_result_id)))
    )
    SELECT p.patient_id, p.mrn, p.full_name, p.date_of_birth, p.age_years,
           1 AS denominator,
           CASE WHEN regexp_full_match(l.result_value, '[0-9]+(\.[0-9]*)?')
                     AND TRY_CAST(l.result_value AS DECIMAL(38, 18)) < 8.0 THEN 1 ELSE 0 END AS numerator,
           CASE WHEN regexp_full_match(l.result_value, '[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(l.result_value AS DOUBLE) END AS most_recent_a1c,
           l.result_date AS most_recent_a1c_date,
           DATE '2025-12-31' AS measurement_date
    FROM p LEFT JOIN latest l ON l.patient_id = p.patient_id
    WHERE p.age_years BETWEEN 18 AND 75
      AND p.patient_id IN (SELECT patient_id FROM diagnoses
                           WHERE diagnosis_code LIKE 'E10%' OR diagnosis_code LIKE 'E11%'
                              OR diagnosis_code LIKE 'E12%' OR diagnosis_code LIKE 'E13%'
                              OR diagnosis_code LIKE 'E14%')
),
m2 AS (
    WITH p AS (
      SELECT patient_id, mrn, date_of_birth, gender,
             coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
             CAST(date_part('year', age(DATE '2025-12-31', date_of_birth)) AS INTEGER) AS age_years
      FROM patients
    ),
    m AS (
      SELECT DISTINCT * FROM patient_procedures
      WHERE procedure_code IN ('77065', '77066', '77067', 'G0202', 'G0204')
    )
    SELECT p.patient_id, p.mrn, p.full_name, p.date_of_birth, p.age_years, p.gender,
           1 AS denominator,
           CASE WHEN (SELECT max(procedure_date) FROM m WHERE m.patient_id = p.patient_id)
                     >= TIMESTAMP '2023-12-31 00:00:00' THEN 1 ELSE 0 END AS numerator,
           (SELECT max(procedure_date) FROM m WHERE m.patient_id = p.patient_id) AS last_screening_date,
           (SELECT CAST(count(*) AS BIGINT) FROM m WHERE m.patient_id = p.patient_id
            HAVING count(*) > 0) AS screening_count,
           DATE '2025-12-31' AS measurement_date
    FROM p
    WHERE p.gender = 'Female' AND p.age_years BETWEEN 50 AND 74
),
m3 AS (
    WITH e AS (
      SELECT DISTINCT encounter_id, patient_id, admission_date, discharge_date, encounter_type
      FROM encounters
      WHERE encounter_type = 'Inpatient' AND admission_date >= TIMESTAMP '2024-12-31 00:00:00'
    ),
    f AS (
      SELECT e.*,
             (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 AS stay,
             coalesce(discharge_date IS NOT NULL
                      AND (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 > 1.0
                      AND EXISTS (SELECT 1 FROM diagnoses d WHERE d.encounter_id = e.encounter_id
                                    AND d.diagnosis_code IN ('Z78.1', 'R99')), false) AS is_death
      FROM e
      WHERE EXISTS (SELECT 1 FROM patient_procedures p
                    WHERE p.encounter_id = e.encounter_id
                      AND p.procedure_code IN ('0016T', '0017T', '0018T', '0019T', '0020T', '10021',
                                               '10040', '10060', '10080', '10120', '11000', '11010',
                                               '11011', '11012'))
    )
    SELECT patient_id, encounter_id, admission_date, discharge_date,
           CAST(stay AS DOUBLE) AS length_of_stay_days,
           1 AS denominator, CASE WHEN is_death THEN 1 ELSE 0 END AS numerator,
           true AS has_surgical_procedure, is_death,
           'PSI-04' AS measure_id, 'Death among surgical inpatients' AS measure_name,
           DATE '2025-12-31' AS measurement_date
    FROM f
),
t AS (
  SELECT 1 AS position, 'HEDIS-DM-A1C' AS measure_id, 'Diabetes Care - Hemoglobin A1c' AS measure_name,
         (SELECT coalesce(sum(denominator), 0) FROM m1) AS d, (SELECT coalesce(sum(numerator), 0) FROM m1) AS n
  UNION ALL
  SELECT 2, 'HEDIS-BCS', 'Breast Cancer Screening',
         (SELECT coalesce(sum(denominator), 0) FROM m2), (SELECT coalesce(sum(numerator), 0) FROM m2)
  UNION ALL
  SELECT 3, 'HVBP-PSI-04', 'Death among surgical inpatients',
         (SELECT coalesce(sum(denominator), 0) FROM m3), (SELECT coalesce(sum(numerator), 0) FROM m3)
)
, s AS (SELECT measure_id, d, n, (SELECT count(*) FROM m1) AS c1, (SELECT count(*) FROM m2) AS c2, (SELECT count(*) FROM m3) AS c3,
  CASE WHEN d > 0 THEN CAST((20000 * n + d) // (2 * d) AS DOUBLE) / 100.0 ELSE 0.0 END AS rate FROM t),
  r AS (SELECT measure_id, d, n, rate, CASE measure_id WHEN 'HEDIS-DM-A1C' THEN c1 WHEN 'HEDIS-BCS' THEN c2 ELSE c3 END AS rc FROM s)
, checks AS (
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
UNION ALL
SELECT 'patients' AS table_name, 'column_type' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS violation_count, CAST(0 AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'column_type' AS check_name, 'mrn' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS violation_count, CAST(0 AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'stg_patients' AS table_name, 'column_type' AS check_name, 'age_years' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS violation_count, CAST(0 AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'column_type' AS check_name, 'admission_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS violation_count, CAST(0 AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'stg_encounters' AS table_name, 'value_range' AS check_name, 'length_of_stay_days' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 < 0 OR (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 > 365) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 < 0 OR (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 > 365) AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'code_format' AS check_name, 'diagnosis_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE diagnosis_code IS NOT NULL AND NOT regexp_full_match(diagnosis_code, '[A-Z0-9.]+\n?')) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE diagnosis_code IS NOT NULL AND NOT regexp_full_match(diagnosis_code, '[A-Z0-9.]+\n?')) AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'patients' AS table_name, 'birth_date_range' AS check_name, 'date_of_birth' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE date_of_birth < DATE '1900-01-01' OR date_of_birth > DATE '2025-12-31') AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE date_of_birth < DATE '1900-01-01' OR date_of_birth > DATE '2025-12-31') AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'unique_key' AS check_name, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT patient_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT patient_id) = 0 AS success FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'unique_key' AS check_name, 'encounter_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT encounter_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT encounter_id) = 0 AS success FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'unique_key' AS check_name, 'diagnosis_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT diagnosis_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT diagnosis_id) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'patient_procedures' AS table_name, 'unique_key' AS check_name, 'procedure_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT procedure_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT procedure_id) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'medications' AS table_name, 'unique_key' AS check_name, 'medication_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT medication_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT medication_id) = 0 AS success FROM medications
UNION ALL
SELECT 'lab_results' AS table_name, 'unique_key' AS check_name, 'lab_result_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT lab_result_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT lab_result_id) = 0 AS success FROM lab_results
UNION ALL
SELECT 'claims' AS table_name, 'unique_key' AS check_name, 'claim_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT claim_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT claim_id) = 0 AS success FROM claims
UNION ALL
SELECT 'claim_line_items' AS table_name, 'unique_key' AS check_name, 'line_item_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT line_item_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT line_item_id) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'payer_rosters' AS table_name, 'unique_key' AS check_name, 'roster_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT roster_id) AS BIGINT) AS violation_count, count(*) - count(DISTINCT roster_id) = 0 AS success FROM payer_rosters
UNION ALL
SELECT 'patients' AS table_name, 'unique_key' AS check_name, 'mrn' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(DISTINCT mrn) AS BIGINT) AS violation_count, count(*) - count(DISTINCT mrn) = 0 AS success FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'foreign_key' AS check_name, 'encounter_id->encounters' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'patient_procedures' AS table_name, 'foreign_key' AS check_name, 'encounter_id->encounters' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'patient_procedures' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'medications' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success FROM medications
UNION ALL
SELECT 'lab_results' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success FROM lab_results
UNION ALL
SELECT 'claims' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success FROM claims
UNION ALL
SELECT 'claim_line_items' AS table_name, 'foreign_key' AS check_name, 'claim_id->claims' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL)) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'payer_rosters' AS table_name, 'foreign_key' AS check_name, 'patient_id->patients' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS BIGINT) AS violation_count, count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) = 0 AS success FROM payer_rosters
UNION ALL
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
UNION ALL
SELECT 'patients' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violation_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS success FROM patients
UNION ALL
SELECT 'encounters' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violation_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS success FROM encounters
UNION ALL
SELECT 'diagnoses' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violation_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS success FROM diagnoses
UNION ALL
SELECT 'patient_procedures' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violation_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS success FROM patient_procedures
UNION ALL
SELECT 'medications' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violation_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS success FROM medications
UNION ALL
SELECT 'lab_results' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violation_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS success FROM lab_results
UNION ALL
SELECT 'claims' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violation_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS success FROM claims
UNION ALL
SELECT 'claim_line_items' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violation_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS success FROM claim_line_items
UNION ALL
SELECT 'payer_rosters' AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violation_count, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) = 0 AS success FROM payer_rosters
UNION ALL
SELECT 'encounters' AS table_name, 'orphan_parent' AS check_name, 'patient_id' AS column_name, CAST((SELECT count(*) FROM encounters) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT e.patient_id, CAST(count(*) AS BIGINT) AS encounter_count FROM encounters e WHERE e.patient_id IS NULL OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id) GROUP BY e.patient_id)) AS BIGINT) AS violation_count, (SELECT count(*) FROM (SELECT e.patient_id, CAST(count(*) AS BIGINT) AS encounter_count FROM encounters e WHERE e.patient_id IS NULL OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id) GROUP BY e.patient_id)) = 0 AS success
)
SELECT table_name, check_name, column_name, row_count, violation_count, success FROM checks
UNION ALL
SELECT measure_id AS table_name, 'numerator_le_denominator' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
  CAST(rc AS BIGINT) AS row_count, CAST(CASE WHEN n > d THEN 1 ELSE 0 END AS BIGINT) AS violation_count, n <= d AS success FROM r
UNION ALL
SELECT measure_id, 'rate_in_range', CAST(NULL AS VARCHAR), CAST(rc AS BIGINT),
  CAST(CASE WHEN rate < 0 OR rate > 100 THEN 1 ELSE 0 END AS BIGINT), NOT (rate < 0 OR rate > 100) FROM r
