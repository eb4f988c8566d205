-- Every delivered file with its parsed code, year, pollutant, acceptance and line count.
WITH f AS (
    SELECT file_name, count(*) AS n_lines,
           regexp_extract(file_name, '([^/]+)$', 1) AS base
    FROM daily_files GROUP BY file_name
), p AS (
    SELECT file_name, n_lines,
           CASE WHEN regexp_full_match(base, 'daily_[0-9]+_[0-9]+\.csv') THEN regexp_extract(base, '^daily_([0-9]+)_', 1) END AS code,
           CASE WHEN regexp_full_match(base, 'daily_[0-9]+_[0-9]+\.csv') THEN CAST(regexp_extract(base, '_([0-9]+)\.csv$', 1) AS INTEGER) END AS year
    FROM f
)
SELECT file_name, code, year,
       CASE code WHEN '44201' THEN 'ozone' WHEN '88101' THEN 'pm25' WHEN '42602' THEN 'no2' END AS pollutant,
       coalesce(code IN ('44201', '88101', '42602') AND year BETWEEN 1990 AND 2015, false) AS accepted,
       n_lines
FROM p
