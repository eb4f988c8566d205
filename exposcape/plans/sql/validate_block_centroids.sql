-- One row per block id with its status.
WITH p AS (SELECT blk_id, latitude, longitude, count(*) AS n FROM block_centroids GROUP BY ALL),
b AS (SELECT blk_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS pairs, any_value(latitude) AS lat, any_value(longitude) AS lon
      FROM p GROUP BY blk_id)
SELECT blk_id, CASE WHEN pairs = 1 THEN lat END AS latitude, CASE WHEN pairs = 1 THEN lon END AS longitude, n_rows,
       CASE WHEN NOT coalesce(regexp_full_match(blk_id, '[0-9]{15}'), false) THEN 'bad_id'
            WHEN pairs > 1 THEN 'conflict'
            WHEN lat IS NULL OR isnan(lat) OR lat < -90 OR lat > 90 OR lon IS NULL OR isnan(lon) OR lon < -180 OR lon > 180
                THEN 'bad_coordinates'
            WHEN n_rows > 1 THEN 'repeated'
            ELSE 'ok' END AS status
FROM b
