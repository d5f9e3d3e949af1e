WITH sets AS (
    SELECT 'diabetes' AS value_set, diagnosis_id AS row_id, patient_id AS subject, diagnosis_code AS code,
           '^E1[0-4]' AS raw, '^E1[0-4]' AS plain FROM diagnoses
    UNION SELECT 'death_proxy', diagnosis_id, encounter_id, diagnosis_code, '^(R99|Z78[.]1)\z', '^(R99|Z781)\z' FROM diagnoses
    UNION SELECT 'mammography', procedure_id, patient_id, procedure_code, '^(7706[567]|G020[24])\z', '^(7706[567]|G020[24])\z' FROM patient_procedures
    UNION SELECT 'surgical', procedure_id, encounter_id, procedure_code,
           '^(00(16|17|18|19|20)T|10021|100[468]0|10120|11000|1101[012])\z', '^(00(16|17|18|19|20)T|10021|100[468]0|10120|11000|1101[012])\z'
    FROM patient_procedures
), judged AS (
    SELECT *, regexp_matches(code, raw) AS matches,
           regexp_matches(translate(code, 'abcdefghijklmnopqrstuvwxyz .' || chr(9) || chr(10) || chr(13), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), plain) AS near
    FROM sets
)
SELECT value_set, code, count(*) AS row_count, count(DISTINCT subject) AS subject_count,
       count(DISTINCT subject) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM judged o WHERE o.value_set = j.value_set AND o.subject = j.subject AND o.matches)) AS subjects_lost
FROM judged j WHERE near AND NOT matches
GROUP BY value_set, code
