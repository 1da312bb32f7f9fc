-- Telemetry with non-finite measures turned into nulls.
SELECT reading_id, batch_id, received_at, ts, asset_id,
       split_part(asset_id, '_', 1) AS asset_type,
       if(isfinite(temperature_c), temperature_c, NULL) AS temperature_c,
       if(isfinite(wind_speed_ms), wind_speed_ms, NULL) AS wind_speed_ms,
       if(isfinite(cloud_cover), cloud_cover, NULL) AS cloud_cover,
       if(isfinite(market_price_eur_mwh), market_price_eur_mwh, NULL) AS market_price_eur_mwh,
       if(isfinite(grid_imbalance), grid_imbalance, NULL) AS grid_imbalance,
       if(isfinite(power_mw), power_mw, NULL) AS power_mw,
       if(isfinite(state_of_charge), state_of_charge, NULL) AS state_of_charge
FROM energy_observations
