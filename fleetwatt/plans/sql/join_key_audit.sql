WITH versions AS (
    SELECT 'telemetry' AS side, ts, asset_id, reading_id AS id,
           [temperature_c, wind_speed_ms, cloud_cover, market_price_eur_mwh, grid_imbalance,
            power_mw, state_of_charge] AS numbers
    FROM energy_observations
    UNION ALL
    SELECT 'weather', ts, asset_id, weather_id,
           [temperature_forecast_c, wind_speed_forecast_ms, cloud_cover_forecast]
    FROM weather_forecast
)
SELECT side, ts, asset_id, count(*) AS copies,
       count(DISTINCT list_transform(numbers, lambda x: if(isfinite(x), x, NULL))) AS versions,
       min(id) AS first_id, max(id) AS last_id
FROM versions
WHERE ts IS NOT NULL AND asset_id IS NOT NULL
GROUP BY side, ts, asset_id
HAVING count(*) > 1
