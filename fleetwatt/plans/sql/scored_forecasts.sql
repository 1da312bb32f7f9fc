-- Logged day-ahead forecasts with a finite outcome y and prediction p.
SELECT ts, asset_id, split_part(asset_id, '_', 1) AS asset_type, power_mw,
       target_power_mw_24h AS y, prediction_mw AS p, abs(y - p) AS miss
FROM day_ahead_log
WHERE isfinite(target_power_mw_24h) AND isfinite(prediction_mw)
