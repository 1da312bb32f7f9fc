SELECT asset_id, count(*) AS row_count, sigma AS robust_sigma_mw,
       avg(abs(y - p50)) AS point_mae_mw, sqrt(avg(pow(y - p50, 2))) AS point_rmse_mw,
       avg(p50 - y) AS bias_mw, avg(p90 - p10) AS mean_interval_width_mw,
       avg((y BETWEEN p10 AND p90)::INTEGER) AS actual_coverage,
       actual_coverage - 0.8 AS coverage_gap
FROM ${wind_quantiles}
WHERE miss + sigma IS NOT NULL
GROUP BY asset_id, sigma
