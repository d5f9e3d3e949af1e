-- Source rows of the three measures on 2025-12-31, found subject by subject.
WITH ages AS (
    SELECT patient_id, gender, date_part('year', age(DATE '2025-12-31', date_of_birth)) AS age_years FROM patients
), diabetic AS (
    SELECT patient_id FROM ages a WHERE age_years BETWEEN 18 AND 75
      AND EXISTS (SELECT 1 FROM diagnoses d WHERE d.patient_id = a.patient_id AND regexp_matches(d.diagnosis_code, '^E1[0-4]'))
), screened AS (
    SELECT patient_id FROM ages WHERE gender = 'Female' AND age_years BETWEEN 50 AND 74
), surgical AS (
    SELECT * FROM patient_procedures WHERE procedure_code IN ('0016T', '0017T', '0018T', '0019T', '0020T', '10021', '10040',
        '10060', '10080', '10120', '11000', '11010', '11011', '11012')
), stays AS (
    SELECT * FROM encounters WHERE encounter_type = 'Inpatient' AND admission_date >= TIMESTAMP '2024-12-31 00:00:00'
      AND encounter_id IN (SELECT encounter_id FROM surgical)
), labs AS (
    SELECT DISTINCT * FROM lab_results WHERE (lab_code = 'A1C' OR lab_name ILIKE '%hemoglobin a1c%') AND year(result_date) = 2025
    QUALIFY dense_rank() OVER (PARTITION BY patient_id ORDER BY result_date DESC, lab_result_id DESC) = 1
)
SELECT 'HEDIS-DM-A1C' AS measure_id, patient_id AS subject_id, 'denominator' AS role, 'patients' AS table_name,
       patient_id AS row_id, created_at
FROM patients WHERE patient_id IN (FROM diabetic)
UNION SELECT 'HEDIS-DM-A1C', patient_id, 'denominator', 'diagnoses', diagnosis_id, created_at
FROM diagnoses WHERE regexp_matches(diagnosis_code, '^E1[0-4]') AND patient_id IN (FROM diabetic)
UNION SELECT 'HEDIS-DM-A1C', patient_id, 'numerator', 'lab_results', lab_result_id, created_at
FROM labs WHERE patient_id IN (FROM diabetic)
UNION SELECT 'HEDIS-BCS', patient_id, 'denominator', 'patients', patient_id, created_at
FROM patients WHERE patient_id IN (FROM screened)
UNION SELECT 'HEDIS-BCS', patient_id, 'numerator', 'patient_procedures', procedure_id, created_at
FROM patient_procedures WHERE procedure_code IN ('77065', '77066', '77067', 'G0202', 'G0204') AND patient_id IN (FROM screened)
UNION SELECT 'HVBP-PSI-04', encounter_id, 'denominator', 'encounters', encounter_id, created_at FROM stays
UNION SELECT 'HVBP-PSI-04', encounter_id, 'denominator', 'patient_procedures', procedure_id, created_at
FROM surgical WHERE encounter_id IN (SELECT encounter_id FROM stays)
UNION SELECT 'HVBP-PSI-04', encounter_id, 'numerator', 'diagnoses', diagnosis_id, created_at
FROM diagnoses WHERE diagnosis_code IN ('Z78.1', 'R99') AND encounter_id IN (SELECT encounter_id FROM stays)
