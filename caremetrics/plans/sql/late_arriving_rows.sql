-- Rows loaded more than 30 days after their event time.
WITH r AS (
  SELECT 'encounters' AS table_name, encounter_id AS row_id, admission_date AS event_time, created_at FROM encounters
  UNION SELECT 'diagnoses', diagnosis_id, diagnosis_date, created_at FROM diagnoses
  UNION SELECT 'patient_procedures', procedure_id, procedure_date, created_at FROM patient_procedures
  UNION SELECT 'lab_results', lab_result_id, result_date, created_at FROM lab_results
  UNION SELECT 'medications', medication_id, prescription_date, created_at FROM medications
  UNION SELECT 'claims', claim_id, CAST(service_date AS TIMESTAMP), created_at FROM claims
  UNION SELECT 'claim_line_items', line_item_id, CAST(service_date AS TIMESTAMP), created_at FROM claim_line_items
)
SELECT table_name, row_id, event_time, created_at,
       CAST((epoch_us(created_at) - epoch_us(event_time)) / 86400000000.0 AS DOUBLE) AS delay_days
FROM r WHERE (epoch_us(created_at) - epoch_us(event_time)) / 86400000000.0 > 30
