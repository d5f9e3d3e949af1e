-- Claim header total charges against the sum of the claim's distinct lines.
WITH h AS (SELECT claim_id, max(total_charges) AS total_charges FROM claims GROUP BY claim_id),
l AS (SELECT DISTINCT line_item_id, claim_id, total_charge FROM claim_line_items)
SELECT h.claim_id, CAST(h.total_charges AS DECIMAL(10, 2)) AS total_charges,
       CAST((SELECT count(DISTINCT line_item_id) FROM l WHERE l.claim_id = h.claim_id) AS BIGINT) AS line_count,
       CAST((SELECT sum(total_charge) FROM l WHERE l.claim_id = h.claim_id) AS DECIMAL(20, 2)) AS line_total,
       CAST(h.total_charges - (SELECT sum(total_charge) FROM l WHERE l.claim_id = h.claim_id) AS DECIMAL(21, 2)) AS difference,
       coalesce(h.total_charges = (SELECT sum(total_charge) FROM l WHERE l.claim_id = h.claim_id), false) AS matched
FROM h
