-- Every score line ranked within its file by MARE and by RMSPE.
WITH s AS (
    SELECT regexp_extract(file_name, '^(.+)_(max|mean)_results\.csv$', 1) AS pollutant,
           regexp_extract(file_name, '^(.+)_(max|mean)_results\.csv$', 2) AS metric,
           line_no, time_scale, mare, rmspe
    FROM score_files WHERE regexp_full_match(file_name, '.+_(max|mean)_results\.csv')
)
SELECT pollutant, metric, line_no, time_scale, mare, rmspe,
       CAST(rank() OVER (PARTITION BY pollutant, metric ORDER BY mare) AS INTEGER) AS mare_rank,
       CAST(rank() OVER (PARTITION BY pollutant, metric ORDER BY rmspe) AS INTEGER) AS rmspe_rank
FROM s
