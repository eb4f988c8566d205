-- The cleaned monthly series from monitor_readings (DuckDB dialect).
WITH valid AS ({{valid_readings}}),
daily AS (
    SELECT pollutant, longitude, latitude, obs_date, avg(mean_value) AS mean_value, max(max_value) AS max_value
    FROM valid GROUP BY pollutant, longitude, latitude, obs_date
)
SELECT pollutant, longitude, latitude,
       CAST(12 * (year(obs_date) - 1990) + month(obs_date) AS INTEGER) AS month_idx,
       max(max_value) AS max_value, avg(mean_value) AS mean_value
FROM daily
GROUP BY pollutant, longitude, latitude, month_idx
