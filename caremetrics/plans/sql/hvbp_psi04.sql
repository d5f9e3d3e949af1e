-- Deaths among surgical inpatients, as of 2025-12-31: Inpatient stays admitted at or after
-- 2024-12-31 midnight with a surgical procedure; the numerator marks a death proxy.
WITH e AS (
  SELECT DISTINCT encounter_id, patient_id, admission_date, discharge_date, encounter_type
  FROM encounters
  WHERE encounter_type = 'Inpatient' AND admission_date >= TIMESTAMP '2024-12-31 00:00:00'
),
f AS (
  SELECT e.*,
         (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 AS stay,
         coalesce(discharge_date IS NOT NULL
                  AND (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 > 1.0
                  AND EXISTS (SELECT 1 FROM diagnoses d WHERE d.encounter_id = e.encounter_id
                                AND d.diagnosis_code IN ('Z78.1', 'R99')), false) AS is_death
  FROM e
  WHERE EXISTS (SELECT 1 FROM patient_procedures p
                WHERE p.encounter_id = e.encounter_id
                  AND p.procedure_code IN ('0016T', '0017T', '0018T', '0019T', '0020T', '10021',
                                           '10040', '10060', '10080', '10120', '11000', '11010',
                                           '11011', '11012'))
)
SELECT patient_id, encounter_id, admission_date, discharge_date,
       CAST(stay AS DOUBLE) AS length_of_stay_days,
       1 AS denominator, CASE WHEN is_death THEN 1 ELSE 0 END AS numerator,
       true AS has_surgical_procedure, is_death,
       'PSI-04' AS measure_id, 'Death among surgical inpatients' AS measure_name,
       DATE '2025-12-31' AS measurement_date
FROM f
