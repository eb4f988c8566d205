-- Share of calendar days of each site-month with valid data.
WITH valid AS ({{valid_readings}}),
sm AS (
    SELECT pollutant, longitude, latitude, CAST(12 * (year(obs_date) - 1990) + month(obs_date) AS INTEGER) AS month_idx,
           count(DISTINCT obs_date) AS n_days, min(obs_date) AS any_day
    FROM valid GROUP BY ALL
)
SELECT pollutant, longitude, latitude, month_idx, CAST(n_days AS INTEGER) AS n_days,
       CAST(day(last_day(any_day)) AS INTEGER) AS days_in_month,
       n_days / day(last_day(any_day)) AS coverage
FROM sm
