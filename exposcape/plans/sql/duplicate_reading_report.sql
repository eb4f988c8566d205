-- Rows, distinct rows over all columns, and extra copies per source file.
SELECT file_name, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, CAST(sum(n) - count(*) AS BIGINT) AS n_extra
FROM (SELECT *, count(*) AS n FROM monitor_readings GROUP BY ALL) x
GROUP BY file_name
