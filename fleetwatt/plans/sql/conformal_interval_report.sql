SELECT asset_id, calibration_rows, count(*) AS test_rows, r AS radius_mw,
       100 * avg(covered::INTEGER) AS coverage_pct, avg(high - low) AS mean_interval_width_mw,
       avg(miss) AS mae_mw, sqrt(avg(miss * miss)) AS rmse_mw, avg(p - y) AS bias_mw
FROM ${holdout_intervals}
GROUP BY asset_id, calibration_rows, r
