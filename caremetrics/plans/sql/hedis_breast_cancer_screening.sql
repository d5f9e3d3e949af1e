-- Breast cancer screening on 2025-12-31: women aged 50 to 74; the numerator is 1 when the
-- latest mammography (of all time) is at or after 2023-12-31 midnight.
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
