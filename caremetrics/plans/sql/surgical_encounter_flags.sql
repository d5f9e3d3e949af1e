-- Each distinct encounter, flagged when a surgical procedure is recorded on it.
SELECT e.encounter_id,
       EXISTS (SELECT 1 FROM patient_procedures p
               WHERE p.encounter_id = e.encounter_id
                 AND p.procedure_code IN ('0016T', '0017T', '0018T', '0019T', '0020T', '10021',
                                          '10040', '10060', '10080', '10120', '11000', '11010',
                                          '11011', '11012')) AS has_surgical_procedure
FROM (SELECT DISTINCT encounter_id FROM encounters) e
