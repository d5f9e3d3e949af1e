-- Each patient's latest admission; ties go to the greater encounter id.
WITH e AS (SELECT DISTINCT patient_id, admission_date, encounter_id, encounter_type, facility_id, discharge_date
           FROM encounters WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL)
SELECT patient_id, admission_date, encounter_id, encounter_type, facility_id, discharge_date
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admission_date DESC, encounter_id DESC) AS rn FROM e)
WHERE rn = 1
