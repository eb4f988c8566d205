-- Valid monitor readings (DuckDB dialect): known code, a real year-month-day date in 1990-2015,
-- non-null non-NaN mean and max. Every row counts.
SELECT * FROM (
    SELECT CASE parameter_code WHEN '44201' THEN 'ozone' WHEN '88101' THEN 'pm25' WHEN '42602' THEN 'no2' END AS pollutant,
           longitude, latitude, poc,
           CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date_local, '%Y-%m-%d')::DATE END AS obs_date,
           mean_value, max_value
    FROM monitor_readings
) r
WHERE pollutant IS NOT NULL
  AND obs_date BETWEEN DATE '1990-01-01' AND DATE '2015-12-31'
  AND mean_value IS NOT NULL AND NOT isnan(mean_value)
  AND max_value IS NOT NULL AND NOT isnan(max_value)
