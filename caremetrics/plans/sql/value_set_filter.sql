-- Procedures whose code is exactly a mammography code.
SELECT * FROM patient_procedures WHERE procedure_code IN ('77065', '77066', '77067', 'G0202', 'G0204')
