-- Encounter patient ids with no patient row, NULL included.
SELECT e.patient_id, CAST(count(*) AS BIGINT) AS encounter_count FROM encounters e WHERE e.patient_id IS NULL OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id) GROUP BY e.patient_id
