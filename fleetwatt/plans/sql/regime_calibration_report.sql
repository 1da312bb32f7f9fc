SELECT asset_id, wind_regime, calibration_rows, count(ts) AS test_rows,
       calibration_rows < 10 AS used_fallback, r AS radius_mw,
       100 * avg(covered::INTEGER) AS coverage_pct
FROM ${regime_radii} LEFT JOIN ${wind_regime_intervals} USING (asset_id, wind_regime)
GROUP BY asset_id, wind_regime, calibration_rows, r
