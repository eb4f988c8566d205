-- Bagged space-time IDW at every distinct block and month, by brute force (DuckDB dialect).
-- {{monthly_series}} is replaced by the monthly series query.
WITH monthly AS ({{monthly_series}}),
settings AS (
    SELECT * FROM model_settings
    WHERE time_scale IS NOT NULL AND neighbors IS NOT NULL AND power IS NOT NULL AND alpha IS NOT NULL AND bags IS NOT NULL
),
obs AS (
    SELECT m.*,
           CAST('0x' || substr(md5('42|' || m.pollutant || '|' || CAST(round(m.longitude * 1e7) AS BIGINT) || '|'
                || CAST(round(m.latitude * 1e7) AS BIGINT) || '|' || m.month_idx), 1, 15) AS BIGINT) AS h
    FROM monthly m JOIN settings s USING (pollutant)
),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY pollutant ORDER BY h, longitude, latitude, month_idx) - 1 AS pos FROM obs
),
sizes AS (SELECT pollutant, count(*) AS n FROM positioned GROUP BY pollutant),
bags AS (
    SELECT s.pollutant, b.range AS bag, z.n, CAST(floor(z.n * s.alpha) AS BIGINT) AS n_draws
    FROM settings s JOIN sizes z USING (pollutant), range(s.bags) b
),
draws AS (
    SELECT g.pollutant, g.bag, d.range AS draw,
           CAST('0x' || substr(md5('42|' || g.pollutant || '|-1|' || g.bag || '|' || d.range), 1, 15) AS BIGINT) % g.n AS pos
    FROM bags g, range(g.n_draws) d
),
drawn AS (
    SELECT d.pollutant, d.bag, d.draw, d.pos, p.longitude, p.latitude, p.month_idx, p.max_value, p.mean_value
    FROM draws d JOIN positioned p USING (pollutant, pos)
),
blocks AS (SELECT DISTINCT blk_id, longitude, latitude FROM block_centroids),
queries AS (
    SELECT s.pollutant, b.blk_id, b.longitude, b.latitude, m.range::INTEGER AS month_idx, s.time_scale, s.neighbors, s.power
    FROM blocks b, settings s, range(s.first_month, 313) m
),
pairs AS (
    SELECT q.pollutant, q.blk_id, q.longitude, q.latitude, q.month_idx, d.bag, q.neighbors, q.power,
           sqrt((q.longitude - d.longitude) ^ 2 + (q.latitude - d.latitude) ^ 2
                + (q.time_scale * (q.month_idx - d.month_idx)) ^ 2) AS distance,
           d.pos, d.draw, d.max_value, d.mean_value
    FROM queries q JOIN drawn d USING (pollutant)
),
nearest AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY pollutant, blk_id, month_idx, bag ORDER BY distance, pos, draw) <= neighbors
),
per_bag AS (
    SELECT pollutant, blk_id, longitude, latitude, month_idx, bag,
           CASE WHEN count(*) FILTER (WHERE distance = 0) > 0
                THEN avg(max_value) FILTER (WHERE distance = 0)
                ELSE sum(max_value * pow(distance, -power)) / sum(pow(distance, -power)) END AS max_est,
           CASE WHEN count(*) FILTER (WHERE distance = 0) > 0
                THEN avg(mean_value) FILTER (WHERE distance = 0)
                ELSE sum(mean_value * pow(distance, -power)) / sum(pow(distance, -power)) END AS mean_est
    FROM nearest
    GROUP BY pollutant, blk_id, longitude, latitude, month_idx, bag
)
SELECT pollutant, blk_id, longitude, latitude, month_idx,
       CAST(1990 + floor((month_idx - 1) / 12) AS INTEGER) AS year,
       CAST((month_idx - 1) % 12 + 1 AS INTEGER) AS month,
       avg(max_est) AS max_est, avg(mean_est) AS mean_est
FROM per_bag
GROUP BY pollutant, blk_id, longitude, latitude, month_idx
