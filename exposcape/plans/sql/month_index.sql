-- Distinct date texts that are real year-month-day dates, with their parts and month index.
SELECT date_local, d AS obs_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(12 * (year(d) - 1990) + month(d) AS INTEGER) AS month_idx
FROM (
    SELECT DISTINCT date_local,
           CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date_local, '%Y-%m-%d')::DATE END AS d
    FROM monitor_readings
) t
WHERE d IS NOT NULL
