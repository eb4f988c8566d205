-- Each pollutant's monthly rows in seeded-hash order.
WITH m AS ({{monthly_series}})
SELECT pollutant, longitude, latitude, month_idx, max_value, mean_value,
       row_number() OVER (PARTITION BY pollutant ORDER BY
           CAST('0x' || substr(md5('42|' || pollutant || '|' || CAST(round(longitude * 1e7) AS BIGINT) || '|'
                || CAST(round(latitude * 1e7) AS BIGINT) || '|' || month_idx), 1, 15) AS BIGINT),
           longitude, latitude, month_idx) - 1 AS pos
FROM m
