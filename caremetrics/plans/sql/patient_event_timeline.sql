-- Each patient's events from five tables, numbered by time, type and id.
WITH ev AS (
  SELECT DISTINCT patient_id, admission_date AS event_time, 'encounter' AS event_type, encounter_id AS event_id, encounter_type AS code FROM encounters
  UNION
  SELECT DISTINCT patient_id, diagnosis_date, 'diagnosis', diagnosis_id, diagnosis_code FROM diagnoses
  UNION
  SELECT DISTINCT patient_id, procedure_date, 'procedure', procedure_id, procedure_code FROM patient_procedures
  UNION
  SELECT DISTINCT patient_id, result_date, 'lab', lab_result_id, lab_code FROM lab_results
  UNION
  SELECT DISTINCT patient_id, prescription_date, 'medication', medication_id, medication_code FROM medications
)
SELECT patient_id,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY event_time, event_type, event_id) AS BIGINT) AS seq,
       event_time, event_type, event_id, code
FROM ev WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
