-- Delay from each real date to the UTC date of its load time, per code and data year.
WITH r AS (
    SELECT parameter_code,
           CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date_local, '%Y-%m-%d')::DATE END AS d,
           CAST(timezone('UTC', loaded_at) AS DATE) AS loaded_day
    FROM monitor_readings
)
SELECT parameter_code, CAST(year(d) AS INTEGER) AS year, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE loaded_day - d > 365) AS BIGINT) AS n_late,
       CAST(max(loaded_day - d) AS INTEGER) AS max_delay_days
FROM r WHERE d IS NOT NULL GROUP BY parameter_code, year
