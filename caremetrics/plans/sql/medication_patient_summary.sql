-- Per patient: prescriptions, distinct drugs (case-insensitive, trimmed) and date range.
SELECT patient_id, CAST(count(DISTINCT medication_id) AS BIGINT) AS prescription_count,
       CAST(count(DISTINCT lower(trim(medication_name))) AS BIGINT) AS drug_count,
       min(prescription_date) AS first_prescription, max(prescription_date) AS last_prescription
FROM medications WHERE patient_id IS NOT NULL GROUP BY patient_id
