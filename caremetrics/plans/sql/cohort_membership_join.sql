-- Every patient flagged when any diagnosis of theirs carries a diabetes code.
SELECT patient_id, mrn,
       patient_id IN (SELECT patient_id FROM diagnoses WHERE patient_id IS NOT NULL
                        AND (diagnosis_code LIKE 'E10%' OR diagnosis_code LIKE 'E11%' OR diagnosis_code LIKE 'E12%'
                             OR diagnosis_code LIKE 'E13%' OR diagnosis_code LIKE 'E14%')) AS in_diabetes_cohort
FROM patients
