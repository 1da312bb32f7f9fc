SELECT ts, asset_id, reading_id, power_mw, market_price_eur_mwh, grid_imbalance, forecast_for_ts,
       weather_id, temperature_forecast_c, wind_speed_forecast_ms, cloud_cover_forecast
FROM ${kept_readings} JOIN ${weather_first_issue} USING (ts, asset_id)
