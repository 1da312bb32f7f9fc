WITH errors AS (
    SELECT reading.asset_id,
           unnest(['temperature_c', 'wind_speed_ms', 'cloud_cover']) AS measure,
           unnest([temperature_forecast_c - temperature_c, wind_speed_forecast_ms - wind_speed_ms,
                   cloud_cover_forecast - cloud_cover]) AS e
    FROM ${kept_readings} AS reading
    JOIN ${weather_first_issue} AS issue
        ON issue.asset_id = reading.asset_id AND issue.forecast_for_ts = reading.ts
)
SELECT asset_id, measure, count(*) AS pair_count, avg(e) AS bias, avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse
FROM errors
WHERE e IS NOT NULL
GROUP BY ALL
