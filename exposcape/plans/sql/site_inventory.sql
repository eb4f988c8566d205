-- Per site: span of months, months, distinct valid days and valid readings.
WITH valid AS ({{valid_readings}})
SELECT pollutant, longitude, latitude,
       CAST(min(12 * (year(obs_date) - 1990) + month(obs_date)) AS INTEGER) AS first_month_idx,
       CAST(max(12 * (year(obs_date) - 1990) + month(obs_date)) AS INTEGER) AS last_month_idx,
       count(DISTINCT 12 * (year(obs_date) - 1990) + month(obs_date)) AS n_months,
       count(DISTINCT obs_date) AS n_days,
       count(*) AS n_readings
FROM valid GROUP BY pollutant, longitude, latitude
