-- Latest A1c row per patient in calendar 2025; ties to the greater lab_result_id.
WITH a1c AS (
  SELECT * FROM lab_results
  WHERE (lab_code = 'A1C' OR lab_name ILIKE '%hemoglobin a1c%')
    AND patient_id IS NOT NULL
    AND result_date >= TIMESTAMP '2025-01-01 00:00:00'
    AND result_date < TIMESTAMP '2026-01-01 00:00:00'
)
SELECT DISTINCT a.patient_id, a.lab_result_id, a.result_date, a.result_value,
       CASE WHEN regexp_full_match(a.result_value, '[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(a.result_value AS DOUBLE) END AS a1c_value
FROM a1c a
WHERE NOT EXISTS (
  SELECT 1 FROM a1c b
  WHERE b.patient_id = a.patient_id
    AND (b.result_date > a.result_date
         OR (b.result_date = a.result_date AND b.lab_result_id > a.lab_result_id))
)
