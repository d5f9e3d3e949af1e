-- Records linked by record number or by name and birth date, directly or over others.
WITH RECURSIVE links AS (
    SELECT a.patient_id AS a, b.patient_id AS b
    FROM patients a JOIN patients b ON a.mrn = b.mrn OR (
        a.date_of_birth = b.date_of_birth AND lower(trim(a.first_name)) = lower(trim(b.first_name))
        AND lower(trim(a.last_name)) = lower(trim(b.last_name)))
), reached AS (
    SELECT patient_id AS a, patient_id AS b FROM patients
    UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), ids AS (
    SELECT a AS patient_id, min(b) AS person FROM reached GROUP BY a
), records AS (
    SELECT i.person, p.*,
           row_number() OVER (PARTITION BY i.person ORDER BY p.updated_at NULLS FIRST, p.patient_id) AS age
    FROM (SELECT DISTINCT * FROM patients) p JOIN ids i ON i.patient_id = p.patient_id
), events AS (
    SELECT patient_id FROM (SELECT DISTINCT * FROM encounters)
    UNION ALL SELECT patient_id FROM (SELECT DISTINCT * FROM diagnoses)
    UNION ALL SELECT patient_id FROM (SELECT DISTINCT * FROM patient_procedures)
    UNION ALL SELECT patient_id FROM (SELECT DISTINCT * FROM medications)
    UNION ALL SELECT patient_id FROM (SELECT DISTINCT * FROM lab_results)
    UNION ALL SELECT patient_id FROM (SELECT DISTINCT * FROM claims)
    UNION ALL SELECT patient_id FROM (SELECT DISTINCT * FROM payer_rosters)
)
SELECT person AS patient_id,
       arg_max(mrn, age) FILTER (WHERE mrn IS NOT NULL) AS mrn,
       arg_max(first_name, age) FILTER (WHERE first_name IS NOT NULL) AS first_name,
       arg_max(last_name, age) FILTER (WHERE last_name IS NOT NULL) AS last_name,
       arg_max(date_of_birth, age) FILTER (WHERE date_of_birth IS NOT NULL) AS date_of_birth,
       arg_max(gender, age) FILTER (WHERE gender IS NOT NULL) AS gender,
       arg_max(race, age) FILTER (WHERE race IS NOT NULL) AS race,
       arg_max(ethnicity, age) FILTER (WHERE ethnicity IS NOT NULL) AS ethnicity,
       min(created_at) AS created_at, max(updated_at) AS updated_at, count(*) AS record_count,
       (SELECT count(*) FROM events e JOIN ids i ON i.patient_id = e.patient_id WHERE i.person = records.person) AS event_count
FROM records GROUP BY person
