-- Each site's three nearest other sites of the same pollutant.
WITH m AS ({{monthly_series}}),
sites AS (SELECT DISTINCT pollutant, longitude, latitude FROM m)
SELECT a.pollutant, a.longitude, a.latitude,
       CAST(row_number() OVER (PARTITION BY a.pollutant, a.longitude, a.latitude
                               ORDER BY (a.longitude - b.longitude) ^ 2 + (a.latitude - b.latitude) ^ 2, b.longitude, b.latitude)
            AS INTEGER) AS rank,
       b.longitude AS nb_longitude, b.latitude AS nb_latitude,
       sqrt((a.longitude - b.longitude) ^ 2 + (a.latitude - b.latitude) ^ 2) AS distance
FROM sites a JOIN sites b ON a.pollutant = b.pollutant AND NOT (a.longitude = b.longitude AND a.latitude = b.latitude)
QUALIFY rank <= 3
