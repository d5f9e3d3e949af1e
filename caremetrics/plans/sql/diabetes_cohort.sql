-- Patients with any diabetes code (E10-E14 prefix, case-sensitive), any date.
SELECT DISTINCT patient_id
FROM diagnoses
WHERE patient_id IS NOT NULL
  AND (diagnosis_code LIKE 'E10%' OR diagnosis_code LIKE 'E11%' OR diagnosis_code LIKE 'E12%'
       OR diagnosis_code LIKE 'E13%' OR diagnosis_code LIKE 'E14%')
