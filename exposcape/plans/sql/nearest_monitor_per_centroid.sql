-- Each block's nearest monitor site per pollutant, ignoring time.
WITH m AS ({{monthly_series}}),
sites AS (SELECT DISTINCT pollutant, longitude, latitude FROM m),
blocks AS (SELECT DISTINCT blk_id, longitude, latitude FROM block_centroids)
SELECT s.pollutant, b.blk_id, s.longitude AS site_longitude, s.latitude AS site_latitude,
       sqrt((b.longitude - s.longitude) ^ 2 + (b.latitude - s.latitude) ^ 2) AS distance
FROM blocks b, sites s
QUALIFY row_number() OVER (PARTITION BY s.pollutant, b.blk_id
                           ORDER BY (b.longitude - s.longitude) ^ 2 + (b.latitude - s.latitude) ^ 2, s.longitude, s.latitude) = 1
