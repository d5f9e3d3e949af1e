-- Diabetic patients from clinical diagnoses, from claim lines, or from both.
WITH ehr AS (SELECT DISTINCT patient_id FROM diagnoses WHERE patient_id IS NOT NULL
             AND (diagnosis_code LIKE 'E10%' OR diagnosis_code LIKE 'E11%' OR diagnosis_code LIKE 'E12%'
                  OR diagnosis_code LIKE 'E13%' OR diagnosis_code LIKE 'E14%')),
clm AS (SELECT DISTINCT c.patient_id FROM claims c JOIN claim_line_items l ON l.claim_id = c.claim_id
        WHERE c.patient_id IS NOT NULL
          AND (l.diagnosis_code LIKE 'E10%' OR l.diagnosis_code LIKE 'E11%' OR l.diagnosis_code LIKE 'E12%'
               OR l.diagnosis_code LIKE 'E13%' OR l.diagnosis_code LIKE 'E14%'))
SELECT patient_id, patient_id IN (SELECT patient_id FROM ehr) AS in_ehr,
       patient_id IN (SELECT patient_id FROM clm) AS in_claims
FROM (SELECT patient_id FROM ehr UNION SELECT patient_id FROM clm)
