-- Rows disagreeing with the code and year in their source file name.
WITH r AS (
    SELECT file_name, parameter_code,
           regexp_extract(regexp_extract(file_name, '([^/]+)$', 1), '^daily_([0-9]+)_([0-9]+)\.csv$', 1) AS code,
           regexp_extract(regexp_extract(file_name, '([^/]+)$', 1), '^daily_([0-9]+)_([0-9]+)\.csv$', 2) AS yr,
           CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date_local, '%Y-%m-%d')::DATE END AS d
    FROM monitor_readings
)
SELECT file_name, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE parameter_code <> code) AS BIGINT) AS n_code_mismatch,
       CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS n_bad_date,
       CAST(count(*) FILTER (WHERE d IS NOT NULL AND year(d) <> CAST(yr AS INTEGER)) AS BIGINT) AS n_year_mismatch
FROM r WHERE code <> '' GROUP BY file_name
