WITH stays AS (
    SELECT DISTINCT encounter_id, patient_id, facility_id, admission_date, discharge_date
    FROM encounters
    WHERE encounter_type = 'Inpatient' AND patient_id IS NOT NULL AND admission_date IS NOT NULL
), pairs AS (
    SELECT s.encounter_id, n.encounter_id AS next_encounter_id, n.admission_date AS next_admission_date,
           row_number() OVER (PARTITION BY s.encounter_id ORDER BY n.admission_date, n.encounter_id) AS place
    FROM stays s
    JOIN stays n ON n.patient_id = s.patient_id AND n.encounter_id <> s.encounter_id
        AND n.admission_date >= s.discharge_date
)
SELECT s.encounter_id, s.patient_id, s.facility_id, s.discharge_date, p.next_encounter_id, p.next_admission_date,
       coalesce(p.next_admission_date <= s.discharge_date + INTERVAL 720 HOURS, false) AS readmitted
FROM stays s
LEFT JOIN pairs p ON p.encounter_id = s.encounter_id AND p.place = 1
WHERE s.discharge_date >= s.admission_date
