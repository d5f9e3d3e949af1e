-- Lab results dated within calendar 2025.
SELECT * FROM lab_results
WHERE result_date >= TIMESTAMP '2025-01-01 00:00:00' AND result_date < TIMESTAMP '2026-01-01 00:00:00'
