-- The raw patients table in its declared columns.
SELECT patient_id, mrn, first_name, last_name, date_of_birth, gender, race, ethnicity, created_at, updated_at
FROM patients
