-- Patient dimension: staged patients plus age and gender flags on 2025-12-31.
WITH s AS (
  SELECT *, CAST(date_part('year', age(DATE '2025-12-31', date_of_birth)) AS INTEGER) AS age_years,
         coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name
  FROM patients
)
SELECT patient_id, mrn, first_name, last_name, date_of_birth, gender, race, ethnicity,
       created_at, updated_at, age_years, full_name,
       coalesce(age_years BETWEEN 18 AND 75, false) AS is_adult,
       coalesce(age_years BETWEEN 50 AND 75, false) AS is_colorectal_screening_age,
       coalesce(age_years BETWEEN 21 AND 64, false) AS is_cervical_screening_age,
       coalesce(age_years BETWEEN 50 AND 74, false) AS is_breast_cancer_screening_age,
       coalesce(gender = 'Female' AND age_years BETWEEN 21 AND 64, false) AS is_cervical_screening_eligible,
       coalesce(gender = 'Female' AND age_years BETWEEN 50 AND 74, false) AS is_breast_cancer_screening_eligible
FROM s
