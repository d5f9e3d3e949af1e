-- Stays outside 0 to 365 days.
SELECT 'stg_encounters' AS table_name, 'value_range' AS check_name, 'length_of_stay_days' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 < 0 OR (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 > 365) AS BIGINT) AS violation_count, CAST(count(*) FILTER (WHERE (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 < 0 OR (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 > 365) AS BIGINT) = 0 AS success FROM encounters
