-- Stay statistics per facility and encounter type over distinct encounters.
WITH e AS (SELECT *, (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 AS stay
           FROM (SELECT DISTINCT * FROM encounters))
SELECT facility_id, encounter_type, CAST(count(*) AS BIGINT) AS encounter_count,
       CAST(count(stay) AS BIGINT) AS stay_count, CAST(round(avg(stay), 9) AS DOUBLE) AS mean_stay_days,
       CAST(max(stay) AS DOUBLE) AS max_stay_days, CAST(round(median(stay), 9) AS DOUBLE) AS median_stay_days
FROM e GROUP BY facility_id, encounter_type
