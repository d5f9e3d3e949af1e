-- Least and greatest birth date.
SELECT min(date_of_birth) AS min_birth_date, max(date_of_birth) AS max_birth_date FROM patients
