-- Site codes reporting more than one coordinate pair.
SELECT state_code, county_code, site_num, count(*) AS n_pairs, min(latitude) AS lat_min, max(latitude) AS lat_max,
       min(longitude) AS lon_min, max(longitude) AS lon_max
FROM (SELECT DISTINCT state_code, county_code, site_num, latitude, longitude FROM monitor_readings) p
GROUP BY state_code, county_code, site_num
HAVING count(*) > 1
