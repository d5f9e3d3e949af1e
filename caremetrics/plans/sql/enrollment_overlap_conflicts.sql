-- Pairs of one patient's spans with different payers sharing at least one day.
WITH s AS (SELECT DISTINCT roster_id, patient_id, payer_id, effective_date,
                  coalesce(termination_date, DATE '9999-12-31') AS end_date
           FROM payer_rosters
           WHERE patient_id IS NOT NULL AND effective_date IS NOT NULL
             AND (termination_date IS NULL OR termination_date >= effective_date))
SELECT DISTINCT a.roster_id AS roster_id_a, b.roster_id AS roster_id_b, a.patient_id,
       a.payer_id AS payer_id_a, b.payer_id AS payer_id_b,
       greatest(a.effective_date, b.effective_date) AS overlap_start,
       CASE WHEN least(a.end_date, b.end_date) = DATE '9999-12-31' THEN NULL
            ELSE least(a.end_date, b.end_date) END AS overlap_end
FROM s a JOIN s b ON a.patient_id = b.patient_id AND a.roster_id < b.roster_id
WHERE a.payer_id IS DISTINCT FROM b.payer_id
  AND a.effective_date <= b.end_date AND b.effective_date <= a.end_date
