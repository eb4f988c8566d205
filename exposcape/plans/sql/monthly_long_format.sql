-- Monthly rows with max and mean in one value column.
WITH m AS ({{monthly_series}})
SELECT pollutant, longitude, latitude, month_idx, 'max' AS target, max_value AS actual FROM m
UNION ALL
SELECT pollutant, longitude, latitude, month_idx, 'mean' AS target, mean_value AS actual FROM m
