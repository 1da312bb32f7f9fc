-- Per farm with calibration errors: its time cutoff, and the sorted errors up to it.
WITH marked AS (
    SELECT *, quantile_cont(ts, 0.8) OVER (PARTITION BY asset_id) AS cutoff FROM ${wind_forecasts}
)
SELECT asset_id, cutoff, count(*) AS calibration_rows, count(miss) AS n,
       list(miss ORDER BY miss NULLS LAST) AS errors
FROM marked
WHERE ts <= cutoff
GROUP BY asset_id, cutoff
HAVING n > 0
