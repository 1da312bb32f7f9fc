WITH weak AS (
    SELECT asset_id, date_trunc('hour', ts) AS hour_start,
           avg(power_mw) AS actual, avg(capacity * curve) AS expected
    FROM ${wind_readings}
    WHERE v + power_mw IS NOT NULL
    GROUP BY asset_id, hour_start, capacity
    HAVING expected >= 0.25 * capacity AND actual < 0.5 * expected
), runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER series) AS run
    FROM weak
    WINDOW series AS (PARTITION BY asset_id ORDER BY hour_start)
)
SELECT asset_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*) AS hour_count, sum(expected - actual) AS lost_mwh
FROM runs
GROUP BY asset_id, run
HAVING count(*) >= 3
