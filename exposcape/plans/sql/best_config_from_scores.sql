-- Per score file: the line with the lowest MARE and the line with the lowest RMSPE.
WITH s AS (
    SELECT regexp_extract(file_name, '^(.+)_(max|mean)_results\.csv$', 1) AS pollutant,
           regexp_extract(file_name, '^(.+)_(max|mean)_results\.csv$', 2) AS metric,
           line_no, folds, neighbors, power, time_scale, alpha, bags, mare, rmspe
    FROM score_files WHERE regexp_full_match(file_name, '.+_(max|mean)_results\.csv')
)
SELECT pollutant, metric, 'mare' AS criterion, line_no, folds, neighbors, power, time_scale, alpha, bags, mare, rmspe
FROM s QUALIFY row_number() OVER (PARTITION BY pollutant, metric ORDER BY mare, line_no) = 1
UNION ALL
SELECT pollutant, metric, 'rmspe' AS criterion, line_no, folds, neighbors, power, time_scale, alpha, bags, mare, rmspe
FROM s QUALIFY row_number() OVER (PARTITION BY pollutant, metric ORDER BY rmspe, mare, line_no) = 1
