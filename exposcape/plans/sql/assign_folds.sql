-- Shuffled observations dealt round-robin into ten folds.
WITH m AS ({{monthly_series}}),
p AS (
    SELECT pollutant, longitude, latitude, month_idx,
           row_number() OVER (PARTITION BY pollutant ORDER BY
               CAST('0x' || substr(md5('42|' || pollutant || '|' || CAST(round(longitude * 1e7) AS BIGINT) || '|'
                    || CAST(round(latitude * 1e7) AS BIGINT) || '|' || month_idx), 1, 15) AS BIGINT),
               longitude, latitude, month_idx) - 1 AS pos
    FROM m
)
SELECT pollutant, longitude, latitude, month_idx, pos, CAST(pos % 10 AS INTEGER) AS fold FROM p
