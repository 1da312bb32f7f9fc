-- Feature rows with the next day's weather forecast, and the power 24 such rows later.
SELECT *, lead(power_mw, 24) OVER series AS target_power_mw_24h,
       lead(ts, 24) OVER series AS target_ts,
       market_price_eur_mwh + grid_imbalance + CASE
           WHEN asset_id ^@ 'SOLAR_' THEN temperature_forecast_c + cloud_cover_forecast
           WHEN asset_id ^@ 'WIND_' THEN temperature_forecast_c + wind_speed_forecast_ms
           WHEN asset_id ^@ 'BATTERY_' THEN state_of_charge
       END + target_power_mw_24h IS NOT NULL AS complete_for_type
FROM ${feature_table} JOIN ${weather_first_issue} USING (ts, asset_id)
WINDOW series AS (PARTITION BY asset_id ORDER BY ts)
