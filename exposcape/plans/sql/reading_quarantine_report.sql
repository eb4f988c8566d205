-- Left-out readings by raw code and the first reason that applies.
WITH r AS (
    SELECT parameter_code,
           CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date_local, '%Y-%m-%d')::DATE END AS d,
           mean_value, max_value
    FROM monitor_readings
), c AS (
    SELECT parameter_code,
           CASE WHEN parameter_code NOT IN ('44201', '88101', '42602') THEN 'unknown_code'
                WHEN d IS NULL THEN 'bad_date'
                WHEN d NOT BETWEEN DATE '1990-01-01' AND DATE '2015-12-31' THEN 'date_out_of_range'
                WHEN mean_value IS NULL THEN 'null_mean'
                WHEN isnan(mean_value) THEN 'nan_mean'
                WHEN max_value IS NULL THEN 'null_max'
                WHEN isnan(max_value) THEN 'nan_max' END AS reason
    FROM r
)
SELECT parameter_code, reason, count(*) AS n_rows FROM c WHERE reason IS NOT NULL GROUP BY parameter_code, reason
