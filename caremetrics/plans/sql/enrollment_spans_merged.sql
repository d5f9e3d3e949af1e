-- Overlapping or adjoining spans of one patient and payer merged into continuous spans.
WITH s AS (SELECT DISTINCT roster_id, patient_id, payer_id, effective_date,
                  coalesce(termination_date, DATE '9999-12-31') AS end_date
           FROM payer_rosters
           WHERE patient_id IS NOT NULL AND effective_date IS NOT NULL
             AND (termination_date IS NULL OR termination_date >= effective_date)),
flagged AS (SELECT *, CASE WHEN effective_date <= max(end_date) OVER w + 1 THEN 0 ELSE 1 END AS new_span
            FROM s WINDOW w AS (PARTITION BY patient_id, payer_id ORDER BY effective_date, end_date, roster_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
islands AS (SELECT *, sum(new_span) OVER (PARTITION BY patient_id, payer_id
                                           ORDER BY effective_date, end_date, roster_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
            FROM flagged)
SELECT patient_id, payer_id, min(effective_date) AS span_start,
       CASE WHEN max(end_date) = DATE '9999-12-31' THEN NULL ELSE max(end_date) END AS span_end,
       CAST(count(DISTINCT roster_id) AS BIGINT) AS span_count
FROM islands GROUP BY patient_id, payer_id, island
