WITH radii AS (
    SELECT asset_id, cutoff, target_pct, errors[least(n, ((n + 1) * target_pct + 99) // 100)] AS r
    FROM (SELECT *, unnest([50, 60, 70, 80, 90, 95]) AS target_pct FROM ${calibration_errors})
), bounds AS (
    SELECT target_pct, y, greatest(p - r, 0) AS low, least(p + r, capacity) AS high
    FROM ${wind_forecasts} JOIN radii USING (asset_id)
    WHERE ts > cutoff AND miss IS NOT NULL
)
SELECT target_pct, count(*) AS test_rows,
       100 * avg((y BETWEEN low AND high)::INTEGER) AS coverage_pct,
       avg(high - low) AS mean_interval_width_mw
FROM bounds
GROUP BY target_pct
