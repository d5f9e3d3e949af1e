-- Every patient with the latest mammography time and the count of distinct mammography rows.
WITH m AS (SELECT DISTINCT * FROM patient_procedures
           WHERE patient_id IS NOT NULL AND procedure_code IN ('77065', '77066', '77067', 'G0202', 'G0204'))
SELECT p.patient_id, p.mrn,
       (SELECT max(procedure_date) FROM m WHERE m.patient_id = p.patient_id) AS last_screening_date,
       (SELECT CAST(count(*) AS BIGINT) FROM m WHERE m.patient_id = p.patient_id HAVING count(*) > 0) AS screening_count
FROM patients p
