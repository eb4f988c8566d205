-- Missing months and the longest run of them per site.
WITH m AS ({{monthly_series}}),
g AS (
    SELECT *, month_idx - lag(month_idx) OVER (PARTITION BY pollutant, longitude, latitude ORDER BY month_idx) - 1 AS gap
    FROM m
)
SELECT pollutant, longitude, latitude, min(month_idx) AS first_month_idx, max(month_idx) AS last_month_idx,
       count(*) AS n_months, CAST(max(month_idx) - min(month_idx) + 1 - count(*) AS BIGINT) AS n_missing,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY pollutant, longitude, latitude
