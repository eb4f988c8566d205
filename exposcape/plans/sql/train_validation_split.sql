-- Role of every observation in each of ten splits, and its index among the training rows.
WITH m AS ({{monthly_series}}),
p AS (
    SELECT pollutant,
           row_number() OVER (PARTITION BY pollutant ORDER BY
               CAST('0x' || substr(md5('42|' || pollutant || '|' || CAST(round(longitude * 1e7) AS BIGINT) || '|'
                    || CAST(round(latitude * 1e7) AS BIGINT) || '|' || month_idx), 1, 15) AS BIGINT),
               longitude, latitude, month_idx) - 1 AS pos
    FROM m
), s AS (SELECT p.pollutant, CAST(r.range AS INTEGER) AS split, p.pos FROM p, range(10) r)
SELECT pollutant, split, pos,
       CASE WHEN pos % 10 = split THEN 'validation' ELSE 'train' END AS role,
       CASE WHEN pos % 10 <> split
            THEN row_number() OVER (PARTITION BY pollutant, split, pos % 10 = split ORDER BY pos) - 1 END AS train_idx
FROM s
