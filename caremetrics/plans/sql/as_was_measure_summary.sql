-- The measure summary for 2025-12-31 from rows loaded by 2026-01-15 00:00:00 only.
WITH patients AS (SELECT * FROM main.patients WHERE created_at <= TIMESTAMP '2026-01-15 00:00:00'),
encounters AS (SELECT * FROM main.encounters WHERE created_at <= TIMESTAMP '2026-01-15 00:00:00'),
diagnoses AS (SELECT * FROM main.diagnoses WHERE created_at <= TIMESTAMP '2026-01-15 00:00:00'),
patient_procedures AS (SELECT * FROM main.patient_procedures WHERE created_at <= TIMESTAMP '2026-01-15 00:00:00'),
lab_results AS (SELECT * FROM main.lab_results WHERE created_at <= TIMESTAMP '2026-01-15 00:00:00'),
m1 AS (
    WITH p AS (
      SELECT patient_id, mrn, date_of_birth,
             coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
             CAST(date_part('year', age(DATE '2025-12-31', date_of_birth)) AS INTEGER) AS age_years
      FROM patients
    ),
    a1c AS (
      SELECT * FROM lab_results
      WHERE (lab_code = 'A1C' OR lab_name ILIKE '%hemoglobin a1c%')
        AND result_date >= TIMESTAMP '2025-01-01 00:00:00'
        AND result_date < TIMESTAMP '2026-01-01 00:00:00'
    ),
    latest AS (
      SELECT DISTINCT a.patient_id, a.result_date, a.result_value
      FROM a1c a
      WHERE NOT EXISTS (SELECT 1 FROM a1c b
                        WHERE b.patient_id = a.patient_id
                          AND (b.result_date > a.result_date
                               OR (b.result_date = a.result_date AND b.lab_result_id > a.lab_result_id)))
    )
    SELECT p.patient_id, p.mrn, p.full_name, p.date_of_birth, p.age_years,
           1 AS denominator,
           CASE WHEN regexp_full_match(l.result_value, '[0-9]+(\.[0-9]*)?')
                     AND TRY_CAST(l.result_value AS DECIMAL(38, 18)) < 8.0 THEN 1 ELSE 0 END AS numerator,
           CASE WHEN regexp_full_match(l.result_value, '[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(l.result_value AS DOUBLE) END AS most_recent_a1c,
           l.result_date AS most_recent_a1c_date,
           DATE '2025-12-31' AS measurement_date
    FROM p LEFT JOIN latest l ON l.patient_id = p.patient_id
    WHERE p.age_years BETWEEN 18 AND 75
      AND p.patient_id IN (SELECT patient_id FROM diagnoses
                           WHERE diagnosis_code LIKE 'E10%' OR diagnosis_code LIKE 'E11%'
                              OR diagnosis_code LIKE 'E12%' OR diagnosis_code LIKE 'E13%'
                              OR diagnosis_code LIKE 'E14%')
),
m2 AS (
    WITH p AS (
      SELECT patient_id, mrn, date_of_birth, gender,
             coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
             CAST(date_part('year', age(DATE '2025-12-31', date_of_birth)) AS INTEGER) AS age_years
      FROM patients
    ),
    m AS (
      SELECT DISTINCT * FROM patient_procedures
      WHERE procedure_code IN ('77065', '77066', '77067', 'G0202', 'G0204')
    )
    SELECT p.patient_id, p.mrn, p.full_name, p.date_of_birth, p.age_years, p.gender,
           1 AS denominator,
           CASE WHEN (SELECT max(procedure_date) FROM m WHERE m.patient_id = p.patient_id)
                     >= TIMESTAMP '2023-12-31 00:00:00' THEN 1 ELSE 0 END AS numerator,
           (SELECT max(procedure_date) FROM m WHERE m.patient_id = p.patient_id) AS last_screening_date,
           (SELECT CAST(count(*) AS BIGINT) FROM m WHERE m.patient_id = p.patient_id
            HAVING count(*) > 0) AS screening_count,
           DATE '2025-12-31' AS measurement_date
    FROM p
    WHERE p.gender = 'Female' AND p.age_years BETWEEN 50 AND 74
),
m3 AS (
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
),
t AS (
  SELECT 1 AS position, 'HEDIS-DM-A1C' AS measure_id, 'Diabetes Care - Hemoglobin A1c' AS measure_name,
         (SELECT coalesce(sum(denominator), 0) FROM m1) AS d, (SELECT coalesce(sum(numerator), 0) FROM m1) AS n
  UNION ALL
  SELECT 2, 'HEDIS-BCS', 'Breast Cancer Screening',
         (SELECT coalesce(sum(denominator), 0) FROM m2), (SELECT coalesce(sum(numerator), 0) FROM m2)
  UNION ALL
  SELECT 3, 'HVBP-PSI-04', 'Death among surgical inpatients',
         (SELECT coalesce(sum(denominator), 0) FROM m3), (SELECT coalesce(sum(numerator), 0) FROM m3)
)
SELECT CAST(position AS INTEGER) AS position, measure_id, measure_name,
       CAST(d AS BIGINT) AS denominator, CAST(n AS BIGINT) AS numerator,
       CASE WHEN d > 0 THEN CAST((20000 * n + d) // (2 * d) AS DOUBLE) / 100.0 ELSE 0.0 END AS rate,
       DATE '2025-12-31' AS measurement_date,
       TIMESTAMP '2026-01-15 00:00:00' AS known_as_of
FROM t
