-- A1c lab rows with the value of plain-number result text.
SELECT lab_result_id, patient_id, lab_code, lab_name, result_value, result_date,
       CASE WHEN regexp_full_match(result_value, '[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(result_value AS DOUBLE) END AS a1c_value
FROM lab_results
WHERE lab_code = 'A1C' OR lab_name ILIKE '%hemoglobin a1c%'
