-- Claim numbers under two or more claim ids, with the latest submission (by load time,
-- then claim id).
WITH c AS (SELECT DISTINCT claim_number, claim_id, created_at, status, total_paid
           FROM claims WHERE claim_number IS NOT NULL),
n AS (SELECT claim_number, count(DISTINCT claim_id) AS submissions FROM c
      GROUP BY claim_number HAVING count(DISTINCT claim_id) >= 2),
latest AS (SELECT DISTINCT * FROM c a WHERE NOT EXISTS (
             SELECT 1 FROM c b WHERE b.claim_number = a.claim_number
               AND (b.created_at > a.created_at OR (a.created_at IS NULL AND b.created_at IS NOT NULL)
                    OR (b.created_at IS NOT DISTINCT FROM a.created_at AND b.claim_id > a.claim_id))))
SELECT n.claim_number, CAST(n.submissions AS BIGINT) AS submissions, l.claim_id AS latest_claim_id,
       l.status AS latest_status, CAST(l.total_paid AS DECIMAL(10, 2)) AS latest_total_paid
FROM n JOIN latest l ON l.claim_number = n.claim_number
