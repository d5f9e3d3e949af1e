-- Every day of 2025 is marked as covered or not; runs of uncovered days are the gaps.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
), covered AS (
    SELECT DISTINCT patient_id, payer_id, day
    FROM payer_rosters JOIN days ON day >= effective_date AND (termination_date IS NULL OR day <= termination_date)
    WHERE patient_id IS NOT NULL
), marked AS (
    SELECT m.patient_id, m.payer_id, d.day, c.day IS NOT NULL AS is_covered
    FROM (SELECT DISTINCT patient_id, payer_id FROM covered) m CROSS JOIN days d
    LEFT JOIN covered c ON c.patient_id = m.patient_id AND c.payer_id IS NOT DISTINCT FROM m.payer_id AND c.day = d.day
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY patient_id, payer_id, is_covered ORDER BY day) AS INTEGER) AS run FROM marked
), gaps AS (
    SELECT patient_id, payer_id, count(*) AS days FROM runs WHERE NOT is_covered GROUP BY patient_id, payer_id, run
), summed AS (
    SELECT patient_id, payer_id, count(*) AS gap_count, max(days) AS longest_gap FROM gaps GROUP BY ALL
)
SELECT m.patient_id, m.payer_id, CAST(count(*) FILTER (WHERE is_covered) AS INTEGER) AS enrolled_days,
       CAST(coalesce(any_value(gap_count), 0) AS INTEGER) AS gap_count, CAST(coalesce(any_value(longest_gap), 0) AS INTEGER) AS longest_gap,
       coalesce(any_value(gap_count), 0) <= 1 AND coalesce(any_value(longest_gap), 0) <= 45
           AND bool_or(is_covered AND day = DATE '2025-12-31') AS continuous
FROM marked m LEFT JOIN summed s ON s.patient_id = m.patient_id AND s.payer_id IS NOT DISTINCT FROM m.payer_id
GROUP BY m.patient_id, m.payer_id
