WITH last_issues AS (
    SELECT * FROM weather_forecast
    QUALIFY weather_id = max(weather_id) OVER (PARTITION BY asset_id, ts)
), triples AS (
    SELECT unnest(['temperature_c', 'wind_speed_ms', 'cloud_cover']) AS measure,
           unnest([temperature_c, wind_speed_ms, cloud_cover]) AS observed,
           unnest([a.temperature_forecast_c, a.wind_speed_forecast_ms, a.cloud_cover_forecast])
               AS issued,
           unnest([z.temperature_forecast_c, z.wind_speed_forecast_ms, z.cloud_cover_forecast])
               AS revised
    FROM ${kept_readings} AS reading
    JOIN ${weather_first_issue} AS a
        ON a.asset_id = reading.asset_id AND a.forecast_for_ts = reading.ts
    JOIN last_issues AS z ON z.asset_id = reading.asset_id AND z.ts = reading.ts
)
SELECT measure, count(*) AS revised_hours,
       count(*) FILTER (abs(revised - observed) < abs(issued - observed)) AS improved_hours,
       avg(abs(issued - observed)) AS first_mae, avg(abs(revised - observed)) AS revised_mae
FROM triples
WHERE observed IS NOT NULL AND isfinite(revised) AND revised <> issued
GROUP BY measure
