WITH parks AS (
    SELECT *, coalesce(capacity_mw, 900) AS capacity,
           if(hour(ts) BETWEEN 7 AND 17, sin(pi() * (hour(ts) - 6) / 12), 0) AS daylight,
           0.85 + 0.15 * sin(2 * pi() * (dayofyear(ts) - 80) / 365) AS season,
           least(greatest(1 - 0.004 * (temperature_c - 25), 0.85), 1.10) AS efficiency,
           capacity * daylight * season * (1 - 0.85 * cloud_cover) * efficiency AS unclipped
    FROM ${kept_readings} LEFT JOIN ${capacities} USING (asset_id)
    WHERE asset_id ^@ 'SOLAR_'
)
SELECT ts, asset_id, capacity AS capacity_mw, power_mw,
       if(cloud_cover + temperature_c IS NULL, NULL, least(greatest(unclipped, 0), capacity))
           AS expected_power_mw,
       power_mw - expected_power_mw AS deviation_mw
FROM parks
