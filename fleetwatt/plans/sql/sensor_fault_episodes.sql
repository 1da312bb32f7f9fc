WITH sensors AS (
    SELECT asset_id, date_trunc('hour', ts) AS hour_start,
           unnest(['temperature_c', 'wind_speed_ms']) AS measure,
           unnest([temperature_c, wind_speed_ms]) AS reported
    FROM ${kept_readings}
), steady AS (
    SELECT asset_id, measure, hour_start, max(reported) AS value
    FROM sensors
    GROUP BY asset_id, measure, hour_start
    HAVING count(DISTINCT reported) <= 1
), runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER same_value) AS run
    FROM steady
    WINDOW same_value AS (PARTITION BY asset_id, measure, value ORDER BY hour_start)
)
SELECT asset_id, measure, value, if(value IS NULL, 'DEAD', 'STUCK') AS fault,
       min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count
FROM runs
GROUP BY asset_id, measure, value, run
HAVING count(*) >= 6
