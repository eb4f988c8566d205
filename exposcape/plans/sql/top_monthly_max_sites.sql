-- The five highest monthly maxima per pollutant and year.
WITH m AS ({{monthly_series}}),
r AS (
    SELECT pollutant, CAST(1990 + floor((month_idx - 1) / 12) AS INTEGER) AS year, longitude, latitude, month_idx, max_value,
           row_number() OVER (PARTITION BY pollutant, 1990 + floor((month_idx - 1) / 12)
                              ORDER BY max_value DESC, longitude, latitude, month_idx) AS rank
    FROM m
)
SELECT pollutant, year, CAST(rank AS INTEGER) AS rank, longitude, latitude, month_idx, max_value FROM r WHERE rank <= 5
