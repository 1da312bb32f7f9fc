SELECT ts, asset_type, count(*) AS asset_count, coalesce(sum(power_mw), 0) AS total_power_mw,
       avg(market_price_eur_mwh) AS avg_market_price,
       avg(temperature_c) AS avg_temperature_c, avg(wind_speed_ms) AS avg_wind_speed_ms,
       avg(cloud_cover) AS avg_cloud_cover, avg(grid_imbalance) AS avg_grid_imbalance
FROM ${kept_readings}
GROUP BY ALL
