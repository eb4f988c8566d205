-- Every interpolation draw with the drawn observation.
WITH m AS ({{monthly_series}}),
settings AS (
    SELECT * FROM model_settings
    WHERE time_scale IS NOT NULL AND neighbors IS NOT NULL AND power IS NOT NULL AND alpha IS NOT NULL AND bags IS NOT NULL
),
positioned AS (
    SELECT m.*, row_number() OVER (PARTITION BY m.pollutant ORDER BY
               CAST('0x' || substr(md5('42|' || m.pollutant || '|' || CAST(round(m.longitude * 1e7) AS BIGINT) || '|'
                    || CAST(round(m.latitude * 1e7) AS BIGINT) || '|' || m.month_idx), 1, 15) AS BIGINT),
               m.longitude, m.latitude, m.month_idx) - 1 AS pos
    FROM m JOIN settings s USING (pollutant)
),
sizes AS (SELECT pollutant, count(*) AS n FROM positioned GROUP BY pollutant),
bags AS (SELECT s.pollutant, b.range AS bag, z.n, CAST(floor(z.n * s.alpha) AS BIGINT) AS n_draws
         FROM settings s JOIN sizes z USING (pollutant), range(s.bags) b),
draws AS (SELECT g.pollutant, CAST(g.bag AS INTEGER) AS bag, d.range AS draw,
                 CAST('0x' || substr(md5('42|' || g.pollutant || '|-1|' || g.bag || '|' || d.range), 1, 15) AS BIGINT) % g.n AS pos
          FROM bags g, range(g.n_draws) d)
SELECT d.pollutant, d.bag, d.draw, d.pos, p.longitude, p.latitude, p.month_idx, p.max_value, p.mean_value
FROM draws d JOIN positioned p USING (pollutant, pos)
