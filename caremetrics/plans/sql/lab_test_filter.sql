-- Lab rows with code A1C or a name containing 'hemoglobin a1c' in any case.
SELECT * FROM lab_results WHERE lab_code = 'A1C' OR lab_name ILIKE '%hemoglobin a1c%'
