SELECT asset_id, floor(2 * v)::BIGINT AS speed_bin, count(*) AS row_count, avg(v) AS mean_speed_ms,
       avg(power_mw) AS mean_power_mw, median(power_mw) AS median_power_mw,
       avg(capacity * curve) AS mean_physics_mw
FROM ${wind_readings}
WHERE v >= 0 AND power_mw IS NOT NULL
GROUP BY 1, 2
