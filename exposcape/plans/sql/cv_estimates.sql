-- Out-of-fold bagged IDW estimates of every observation under the preset settings, by brute force.
-- Training rows of fold f are numbered explicitly by ascending pos.
WITH monthly AS ({{monthly_series}}),
settings AS (
    SELECT * FROM model_settings
    WHERE time_scale IS NOT NULL AND neighbors IS NOT NULL AND power IS NOT NULL AND alpha IS NOT NULL AND bags IS NOT NULL
),
positioned AS MATERIALIZED (
    SELECT m.*, row_number() OVER (PARTITION BY m.pollutant ORDER BY
               CAST('0x' || substr(md5('42|' || m.pollutant || '|' || CAST(round(m.longitude * 1e7) AS BIGINT) || '|'
                    || CAST(round(m.latitude * 1e7) AS BIGINT) || '|' || m.month_idx), 1, 15) AS BIGINT),
               m.longitude, m.latitude, m.month_idx) - 1 AS pos
    FROM monthly m JOIN settings s USING (pollutant)
),
train AS MATERIALIZED (
    SELECT p.pollutant, f.fold, p.pos, row_number() OVER (PARTITION BY p.pollutant, f.fold ORDER BY p.pos) - 1 AS j
    FROM positioned p, range(10) AS f(fold) WHERE p.pos % 10 <> f.fold
),
train_sizes AS (SELECT pollutant, fold, count(*) AS n_train FROM train GROUP BY ALL),
bags AS (
    SELECT t.pollutant, t.fold, b.range AS bag, t.n_train, CAST(floor(t.n_train * s.alpha) AS BIGINT) AS n_draws
    FROM train_sizes t JOIN settings s USING (pollutant), range(s.bags) b
),
draws AS (
    SELECT g.pollutant, g.fold, g.bag, d.range AS draw,
           CAST('0x' || substr(md5('42|' || g.pollutant || '|' || g.fold || '|' || g.bag || '|' || d.range), 1, 15) AS BIGINT) % g.n_train AS j
    FROM bags g, range(g.n_draws) d
),
drawn AS MATERIALIZED (
    SELECT d.pollutant, d.fold, d.bag, d.draw, t.pos, p.longitude, p.latitude, p.month_idx, p.max_value, p.mean_value
    FROM draws d JOIN train t USING (pollutant, fold, j) JOIN positioned p ON p.pollutant = d.pollutant AND p.pos = t.pos
),
queries AS MATERIALIZED (
    SELECT p.pollutant, p.longitude, p.latitude, p.month_idx, p.max_value, p.mean_value, p.pos % 10 AS fold,
           s.time_scale, s.neighbors, s.power
    FROM positioned p JOIN settings s USING (pollutant)
),
pairs AS MATERIALIZED (
    SELECT q.pollutant, q.longitude, q.latitude, q.month_idx, q.fold, q.max_value AS actual_max, q.mean_value AS actual_mean,
           d.bag, q.neighbors, q.power, d.pos, d.draw, d.max_value, d.mean_value,
           sqrt((q.longitude - d.longitude) ^ 2 + (q.latitude - d.latitude) ^ 2
                + (q.time_scale * (q.month_idx - d.month_idx)) ^ 2) AS distance
    FROM queries q JOIN drawn d ON q.pollutant = d.pollutant AND q.fold = d.fold
),
nearest AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY pollutant, longitude, latitude, month_idx, bag ORDER BY distance, pos, draw) <= neighbors
),
per_bag AS (
    SELECT pollutant, longitude, latitude, month_idx, fold, actual_max, actual_mean, bag,
           CASE WHEN count(*) FILTER (WHERE distance = 0) > 0 THEN avg(max_value) FILTER (WHERE distance = 0)
                ELSE sum(max_value * pow(distance, -power)) / sum(pow(distance, -power)) END AS max_est,
           CASE WHEN count(*) FILTER (WHERE distance = 0) > 0 THEN avg(mean_value) FILTER (WHERE distance = 0)
                ELSE sum(mean_value * pow(distance, -power)) / sum(pow(distance, -power)) END AS mean_est
    FROM nearest GROUP BY ALL
)
SELECT pollutant, longitude, latitude, month_idx, CAST(fold AS INTEGER) AS fold, actual_max AS max_value,
       actual_mean AS mean_value, avg(max_est) AS max_est, avg(mean_est) AS mean_est
FROM per_bag
GROUP BY pollutant, longitude, latitude, month_idx, fold, actual_max, actual_mean
