-- Each distinct encounter, flagged when it is a discharged inpatient stay of over a day
-- carrying a death-proxy diagnosis.
SELECT e.encounter_id,
       coalesce(e.encounter_type = 'Inpatient'
                AND e.discharge_date IS NOT NULL
                AND (epoch_us(e.discharge_date) - epoch_us(e.admission_date)) / 86400000000.0 > 1.0
                AND EXISTS (SELECT 1 FROM diagnoses d
                            WHERE d.encounter_id = e.encounter_id
                              AND d.diagnosis_code IN ('Z78.1', 'R99')), false) AS is_death
FROM (SELECT DISTINCT encounter_id, encounter_type, admission_date, discharge_date
      FROM encounters) e
