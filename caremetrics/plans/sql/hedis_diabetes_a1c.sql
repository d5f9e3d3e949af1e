-- Diabetes A1c control on 2025-12-31: diabetic patients aged 18 to 75 and their latest A1c
-- of 2025; the numerator is 1 when that value is under 8.0.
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
