SELECT asset_id,
       CASE WHEN asset_id NOT IN (SELECT asset_id FROM assets) THEN 'UNLISTED'
            WHEN count(ts) = 0 THEN 'SILENT'
            WHEN capacity_mw IS NULL THEN 'NO_CAPACITY'
            ELSE 'OK' END AS status,
       capacity_mw, max(abs(power_mw)) AS peak_power_mw, max(ts) AS last_ts, count(ts) AS readings,
       count(*) FILTER (abs(power_mw) > capacity_mw) AS over_capacity,
       count(*) FILTER (wind_speed_ms < 0) AS negative_speeds,
       count(*) FILTER (ts > date_trunc('hour', ts)) AS off_the_hour
FROM (SELECT asset_id FROM assets UNION SELECT asset_id FROM ${kept_readings})
LEFT JOIN ${capacities} USING (asset_id)
LEFT JOIN ${kept_readings} USING (asset_id)
GROUP BY asset_id, capacity_mw
