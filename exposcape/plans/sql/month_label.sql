-- Calendar and old-report labels of each month index in the monthly series.
WITH m AS ({{monthly_series}})
SELECT DISTINCT month_idx,
       CAST(1990 + floor((month_idx - 1) / 12) AS INTEGER) AS year,
       CAST((month_idx - 1) % 12 + 1 AS INTEGER) AS month,
       CAST(1990 + floor(month_idx / 12) AS INTEGER) AS legacy_year,
       CAST(month_idx % 12 + 1 AS INTEGER) AS legacy_month
FROM m
