-- Diabetes and screening results of 2025-12-31 per provider of the patient.
WITH visits AS (
    SELECT DISTINCT encounter_id, patient_id, provider_id, admission_date FROM encounters
    WHERE encounter_type = 'Outpatient' AND provider_id IS NOT NULL
      AND admission_date >= TIMESTAMP '2023-12-31 00:00:00' AND admission_date < TIMESTAMP '2026-01-01 00:00:00'
), providers AS (
    SELECT patient_id, provider_id FROM visits WHERE patient_id IS NOT NULL GROUP BY patient_id, provider_id
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, max(admission_date) DESC, provider_id) = 1
), people AS (
    SELECT patient_id, gender, date_part('year', age(DATE '2025-12-31', date_of_birth)) AS age_years FROM patients
), results AS (
    SELECT 'HEDIS-DM-A1C' AS measure_id, patient_id, coalesce((
               SELECT regexp_full_match(l.result_value, '[0-9]+(\.[0-9]*)?') AND TRY_CAST(l.result_value AS DECIMAL(38, 18)) < 8
               FROM lab_results l
               WHERE l.patient_id = p.patient_id AND (lab_code = 'A1C' OR lab_name ILIKE '%hemoglobin a1c%') AND year(result_date) = 2025
               ORDER BY result_date DESC, lab_result_id DESC LIMIT 1), false) AS met
    FROM people p
    WHERE age_years BETWEEN 18 AND 75 AND patient_id IN (SELECT patient_id FROM diagnoses WHERE regexp_matches(diagnosis_code, '^E1[0-4]'))
    UNION ALL
    SELECT 'HEDIS-BCS', patient_id, patient_id IN (
               SELECT patient_id FROM patient_procedures
               WHERE procedure_code IN ('77065', '77066', '77067', 'G0202', 'G0204') AND procedure_date >= TIMESTAMP '2023-12-31 00:00:00'
                 AND patient_id IS NOT NULL)
    FROM people WHERE gender = 'Female' AND age_years BETWEEN 50 AND 74
), totals AS (
    SELECT measure_id, provider_id, count(*) AS denominator, count(*) FILTER (WHERE met) AS numerator
    FROM results LEFT JOIN providers USING (patient_id) GROUP BY ALL
)
SELECT measure_id, provider_id, denominator, numerator,
       CAST((20000 * numerator + denominator) // (2 * denominator) AS DOUBLE) / 100.0 AS rate,
       CASE WHEN provider_id IS NOT NULL THEN 1 + (
           SELECT count(*) FROM totals o WHERE o.measure_id = t.measure_id AND o.provider_id IS NOT NULL
             AND o.numerator * t.denominator > t.numerator * o.denominator) END AS provider_rank
FROM totals t
