-- Members of a payer on each day, then per month; 2019-01 to 2025-12.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
), member_days AS (
    SELECT DISTINCT r.patient_id, r.payer_id, d.day
    FROM payer_rosters r JOIN days d ON d.day >= r.effective_date AND (r.termination_date IS NULL OR d.day <= r.termination_date)
    WHERE r.patient_id IS NOT NULL
), members AS (
    SELECT payer_id, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT patient_id) AS members
    FROM member_days GROUP BY ALL
), costs AS (
    SELECT m.payer_id, CAST(date_trunc('month', m.day) AS DATE) AS month, count(*) AS claim_count, sum(c.total_paid) AS total_paid
    FROM (SELECT DISTINCT claim_id, patient_id, service_date, total_paid FROM claims) c
    JOIN member_days m ON m.patient_id = c.patient_id AND m.day = c.service_date
    GROUP BY ALL
)
SELECT m.payer_id, m.month, m.members, coalesce(c.claim_count, 0) AS claim_count,
       CAST(coalesce(c.total_paid, 0) AS DECIMAL(20, 2)) AS total_paid,
       CAST(coalesce(c.total_paid, 0) AS DOUBLE) / m.members AS paid_per_member
FROM members m LEFT JOIN costs c ON c.payer_id IS NOT DISTINCT FROM m.payer_id AND c.month = m.month
