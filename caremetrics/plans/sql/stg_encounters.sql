-- Staged encounters with fractional length of stay in days.
SELECT encounter_id, patient_id, encounter_type, admission_date, discharge_date, facility_id,
       provider_id, primary_diagnosis_code, created_at,
       CAST((epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 AS DOUBLE)
           AS length_of_stay_days
FROM encounters
