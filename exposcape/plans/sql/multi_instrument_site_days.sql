-- Site-days merged from more than one valid reading.
WITH valid AS ({{valid_readings}})
SELECT pollutant, longitude, latitude, obs_date, count(*) AS n_readings, count(DISTINCT poc) AS n_instruments,
       min(mean_value) AS min_mean, max(mean_value) AS max_mean, max(max_value) AS max_max
FROM valid GROUP BY pollutant, longitude, latitude, obs_date
HAVING count(*) > 1
