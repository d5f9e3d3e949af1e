-- Per patient: latest mammography time and count of distinct mammography rows.
WITH m AS (
  SELECT DISTINCT * FROM patient_procedures
  WHERE patient_id IS NOT NULL
    AND procedure_code IN ('77065', '77066', '77067', 'G0202', 'G0204')
)
SELECT patient_id, max(procedure_date) AS last_screening_date,
       CAST(count(*) AS BIGINT) AS screening_count
FROM m
GROUP BY patient_id
