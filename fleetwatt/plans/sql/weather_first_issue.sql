SELECT issue.ts - INTERVAL 24 HOUR AS ts, asset_id, issue.ts AS forecast_for_ts, weather_id,
       if(isfinite(temperature_forecast_c), temperature_forecast_c, NULL) AS temperature_forecast_c,
       if(isfinite(wind_speed_forecast_ms), wind_speed_forecast_ms, NULL) AS wind_speed_forecast_ms,
       if(isfinite(cloud_cover_forecast), cloud_cover_forecast, NULL) AS cloud_cover_forecast,
       count(*) OVER same_hour AS issue_count
FROM weather_forecast AS issue
WHERE issue.ts IS NOT NULL AND asset_id IS NOT NULL
WINDOW same_hour AS (PARTITION BY asset_id, issue.ts)
QUALIFY weather_id = min(weather_id) OVER same_hour
