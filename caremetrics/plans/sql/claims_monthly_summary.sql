-- Distinct claims by service month, claim type and status with exact charge and payment sums.
SELECT CAST(date_trunc('month', service_date) AS DATE) AS service_month, claim_type, status,
       CAST(count(*) AS BIGINT) AS claim_count,
       CAST(sum(total_charges) AS DECIMAL(20, 2)) AS total_charges,
       CAST(sum(total_paid) AS DECIMAL(20, 2)) AS total_paid
FROM (SELECT DISTINCT * FROM claims)
GROUP BY ALL
