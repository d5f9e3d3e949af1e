-- Patients enrolled with each payer on 2025-12-31, with the latest covering span's details.
WITH c AS (SELECT DISTINCT patient_id, payer_id, roster_id, effective_date, plan_type, member_id
           FROM payer_rosters
           WHERE patient_id IS NOT NULL AND effective_date <= DATE '2025-12-31'
             AND (termination_date IS NULL OR termination_date >= DATE '2025-12-31'))
SELECT patient_id, payer_id, CAST(span_count AS BIGINT) AS span_count, effective_date, plan_type, member_id
FROM (SELECT *, count(DISTINCT roster_id) OVER (PARTITION BY patient_id, payer_id) AS span_count,
             row_number() OVER (PARTITION BY patient_id, payer_id
                                ORDER BY effective_date DESC, roster_id DESC) AS rn
      FROM c)
WHERE rn = 1
