WITH windows AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT ts, asset_id, y, p, miss FROM ${scored_forecasts})
)
SELECT asset_id, window_start, count(*) AS row_count, avg(miss) AS mae_mw,
       sqrt(avg(miss * miss)) AS rmse_mw, avg(p - y) AS bias_mw,
       CASE WHEN round(mae_mw, 3) < 30 THEN 'EXCELLENT' WHEN round(mae_mw, 3) < 60 THEN 'GOOD'
            WHEN round(mae_mw, 3) < 100 THEN 'WARNING' ELSE 'POOR' END AS health
FROM windows
GROUP BY asset_id, window_start
