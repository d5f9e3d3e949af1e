-- Inpatients in house per facility for every day of 2019 to 2025.
WITH s AS (SELECT DISTINCT encounter_id, facility_id, admission_date, discharge_date FROM encounters
           WHERE encounter_type = 'Inpatient' AND admission_date IS NOT NULL
             AND (discharge_date IS NULL OR discharge_date >= admission_date)),
d AS (SELECT CAST(day AS DATE) AS census_date
      FROM generate_series(DATE '2019-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(day))
SELECT d.census_date, s.facility_id, CAST(count(DISTINCT s.encounter_id) AS BIGINT) AS census
FROM d JOIN s ON s.admission_date < CAST(d.census_date + 1 AS TIMESTAMP)
             AND (s.discharge_date IS NULL OR s.discharge_date >= CAST(d.census_date AS TIMESTAMP))
GROUP BY d.census_date, s.facility_id
