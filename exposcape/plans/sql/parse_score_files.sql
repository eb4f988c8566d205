-- Score lines with pollutant and metric from the file name.
SELECT regexp_extract(file_name, '^(.+)_(max|mean)_results\.csv$', 1) AS pollutant,
       regexp_extract(file_name, '^(.+)_(max|mean)_results\.csv$', 2) AS metric,
       line_no, folds, neighbors, power, time_scale, alpha, bags, mare, rmspe
FROM score_files
WHERE regexp_full_match(file_name, '.+_(max|mean)_results\.csv')
