-- Network summary per pollutant and month.
WITH m AS ({{monthly_series}})
SELECT pollutant, month_idx,
       CAST(1990 + floor((month_idx - 1) / 12) AS INTEGER) AS year,
       CAST((month_idx - 1) % 12 + 1 AS INTEGER) AS month,
       count(*) AS n_sites, avg(mean_value) AS avg_mean_value, max(max_value) AS max_max_value
FROM m GROUP BY pollutant, month_idx
