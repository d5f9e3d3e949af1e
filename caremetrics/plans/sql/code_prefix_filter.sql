-- Diagnoses whose raw code starts with a diabetes prefix, case-sensitive.
SELECT * FROM diagnoses
WHERE diagnosis_code LIKE 'E10%' OR diagnosis_code LIKE 'E11%' OR diagnosis_code LIKE 'E12%'
   OR diagnosis_code LIKE 'E13%' OR diagnosis_code LIKE 'E14%'
