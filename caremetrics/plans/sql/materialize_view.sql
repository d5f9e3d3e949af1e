-- The staged patients, published as a view and read back.
SELECT patient_id, mrn, first_name, last_name, date_of_birth, gender, race, ethnicity,
       created_at, updated_at,
       CAST(date_part('year', age(DATE '2025-12-31', date_of_birth)) AS INTEGER) AS age_years,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name
FROM patients
