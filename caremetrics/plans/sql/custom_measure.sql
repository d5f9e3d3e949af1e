-- The user-defined measure with its default conditions: women aged 21 to 64 on 2025-12-31
-- form the denominator; those aged 40 or more the numerator.
WITH p AS (
  SELECT patient_id, mrn, gender,
         coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
         CAST(date_part('year', age(DATE '2025-12-31', date_of_birth)) AS INTEGER) AS age_years
  FROM patients
)
SELECT patient_id, mrn, full_name, 1 AS denominator,
       CASE WHEN age_years >= 40 THEN 1 ELSE 0 END AS numerator
FROM p
WHERE gender = 'Female' AND age_years BETWEEN 21 AND 64
