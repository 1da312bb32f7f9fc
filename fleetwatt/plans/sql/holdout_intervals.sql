-- Each farm's later forecasts with their 80% bounds.
WITH radii AS (
    SELECT asset_id, cutoff, calibration_rows, errors[least(n, ceil(0.8 * (n + 1))::BIGINT)] AS r
    FROM ${calibration_errors}
)
SELECT *, if(p - r < 0, 0, p - r) AS low, if(p + r > capacity, capacity, p + r) AS high,
       (y BETWEEN low AND high) IS TRUE AS covered
FROM ${wind_forecasts} JOIN radii USING (asset_id)
WHERE ts > cutoff
