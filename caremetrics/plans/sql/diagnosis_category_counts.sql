-- Distinct diagnoses and patients per diagnosis year and category.
SELECT CAST(year(diagnosis_date) AS INTEGER) AS diagnosis_year,
       CASE
         WHEN diagnosis_code LIKE 'E10%' OR diagnosis_code LIKE 'E11%' OR diagnosis_code LIKE 'E12%'
           OR diagnosis_code LIKE 'E13%' OR diagnosis_code LIKE 'E14%' THEN 'Diabetes'
         WHEN diagnosis_code LIKE 'I10%' OR diagnosis_code LIKE 'I11%' OR diagnosis_code LIKE 'I12%'
           OR diagnosis_code LIKE 'I13%' OR diagnosis_code LIKE 'I15%' THEN 'Hypertension'
         WHEN diagnosis_code LIKE 'C%' AND diagnosis_code NOT LIKE 'C9%' THEN 'Cancer'
         WHEN diagnosis_code LIKE 'F%' THEN 'Mental Health'
         ELSE 'Other'
       END AS diagnosis_category,
       CAST(count(DISTINCT diagnosis_id) AS BIGINT) AS diagnosis_count,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patient_count
FROM diagnoses GROUP BY ALL
