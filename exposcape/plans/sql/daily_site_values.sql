-- Merged site-day values of valid readings.
WITH valid AS ({{valid_readings}})
SELECT pollutant, longitude, latitude, obs_date, avg(mean_value) AS mean_value, max(max_value) AS max_value,
       count(*) AS n_readings
FROM valid GROUP BY pollutant, longitude, latitude, obs_date
