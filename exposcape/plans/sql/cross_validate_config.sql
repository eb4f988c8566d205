-- Per-fold MARE and RMSPE of the preset model, per target.
WITH p AS ({{cv_estimates}}),
t AS (
    SELECT pollutant, fold, 'max' AS target, max_est AS est, max_value AS actual FROM p
    UNION ALL
    SELECT pollutant, fold, 'mean' AS target, mean_est AS est, mean_value AS actual FROM p
)
SELECT pollutant, target, fold, count(*) AS n_validation,
       CAST(count(*) FILTER (WHERE actual = 0) AS BIGINT) AS n_skipped,
       avg(abs(est - actual) / actual) FILTER (WHERE actual <> 0) AS mare,
       100 * sqrt(avg(((est - actual) / actual) ^ 2) FILTER (WHERE actual <> 0)) AS rmspe
FROM t GROUP BY pollutant, target, fold
