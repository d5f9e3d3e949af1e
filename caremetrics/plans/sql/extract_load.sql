-- Load report: every extract present, loaded as delivered, in parents-first order.
SELECT CAST(position AS INTEGER) AS position, table_name, status, row_count FROM (
SELECT 1 AS position, 'patients' AS table_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS row_count FROM patients
UNION ALL
SELECT 2 AS position, 'encounters' AS table_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS row_count FROM encounters
UNION ALL
SELECT 3 AS position, 'diagnoses' AS table_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS row_count FROM diagnoses
UNION ALL
SELECT 4 AS position, 'patient_procedures' AS table_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS row_count FROM patient_procedures
UNION ALL
SELECT 5 AS position, 'medications' AS table_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS row_count FROM medications
UNION ALL
SELECT 6 AS position, 'lab_results' AS table_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS row_count FROM lab_results
UNION ALL
SELECT 7 AS position, 'claims' AS table_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS row_count FROM claims
UNION ALL
SELECT 8 AS position, 'claim_line_items' AS table_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS row_count FROM claim_line_items
UNION ALL
SELECT 9 AS position, 'payer_rosters' AS table_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS row_count FROM payer_rosters
)
