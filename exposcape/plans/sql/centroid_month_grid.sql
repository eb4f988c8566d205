-- Every distinct block for every month its pollutant covers.
WITH settings AS (
    SELECT * FROM model_settings
    WHERE time_scale IS NOT NULL AND neighbors IS NOT NULL AND power IS NOT NULL AND alpha IS NOT NULL AND bags IS NOT NULL
), blocks AS (SELECT DISTINCT blk_id, longitude, latitude FROM block_centroids)
SELECT s.pollutant, b.blk_id, b.longitude, b.latitude, CAST(m.range AS INTEGER) AS month_idx, s.time_scale * m.range AS t
FROM blocks b, settings s, range(s.first_month, 313) m
