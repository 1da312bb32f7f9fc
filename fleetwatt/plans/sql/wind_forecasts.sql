-- Logged wind forecasts with finite speed v, outcome y and prediction p, or nulls in their place.
SELECT ts, asset_id, coalesce(capacity_mw, 1100) AS capacity,
       if(isfinite(wind_speed_forecast_ms), wind_speed_forecast_ms, NULL) AS v,
       if(isfinite(target_power_mw), target_power_mw, NULL) AS y,
       if(isfinite(final_prediction_mw), final_prediction_mw, NULL) AS p,
       abs(y - p) AS miss,
       CASE WHEN v <= 6 THEN 'LOW' WHEN v <= 10 THEN 'MEDIUM' WHEN v <= 14 THEN 'HIGH'
            WHEN v > 14 THEN 'EXTREME' END AS wind_regime
FROM wind_forecast_log LEFT JOIN ${capacities} USING (asset_id)
