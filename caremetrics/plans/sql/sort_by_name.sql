-- Patients numbered by full name, then patient id.
WITH s AS (SELECT patient_id, mrn, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
                  CAST(date_part('year', age(DATE '2025-12-31', date_of_birth)) AS INTEGER) AS age_years
           FROM patients)
SELECT patient_id, mrn, full_name, age_years,
       CAST(row_number() OVER (ORDER BY full_name COLLATE "binary", patient_id) AS INTEGER) AS position
FROM s
