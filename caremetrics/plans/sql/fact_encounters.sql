-- Encounter fact: staged encounters plus setting and stay flags.
WITH s AS (
  SELECT *, CAST((epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 AS DOUBLE)
             AS length_of_stay_days
  FROM encounters
)
SELECT encounter_id, patient_id, encounter_type, admission_date, discharge_date, facility_id,
       provider_id, primary_diagnosis_code, created_at, length_of_stay_days,
       coalesce(encounter_type IN ('Inpatient', 'Emergency'), false) AS is_inpatient_encounter,
       coalesce(encounter_type = 'Outpatient', false) AS is_outpatient_encounter,
       coalesce(length_of_stay_days > 30, false) AS is_extended_stay,
       coalesce(encounter_type = 'Inpatient' AND length_of_stay_days <= 4, false) AS is_short_stay,
       coalesce(encounter_type = 'Emergency'
                AND CAST(admission_date AS DATE) = CAST(discharge_date AS DATE), false)
           AS is_same_day_ed_discharge
FROM s
