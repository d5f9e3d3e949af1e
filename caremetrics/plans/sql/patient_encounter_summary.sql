-- Per patient: visits, inpatient and emergency counts, admission range and inpatient days.
WITH e AS (SELECT DISTINCT * FROM encounters WHERE patient_id IS NOT NULL)
SELECT patient_id, CAST(count(DISTINCT encounter_id) AS BIGINT) AS encounter_count,
       CAST(count(DISTINCT encounter_id) FILTER (WHERE encounter_type = 'Inpatient') AS BIGINT) AS inpatient_count,
       CAST(count(DISTINCT encounter_id) FILTER (WHERE encounter_type = 'Emergency') AS BIGINT) AS emergency_count,
       min(admission_date) AS first_admission, max(admission_date) AS last_admission,
       CAST(round(coalesce(sum((epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0)
                FILTER (WHERE encounter_type = 'Inpatient' AND discharge_date >= admission_date), 0.0), 9) AS DOUBLE)
           AS inpatient_days
FROM e GROUP BY patient_id
