WITH hours AS (
    SELECT DISTINCT asset_id, date_trunc('hour', ts) AS reported
    FROM energy_observations
    WHERE ts IS NOT NULL AND asset_id IS NOT NULL
), steps AS (
    SELECT *, lead(reported) OVER (PARTITION BY asset_id ORDER BY reported) AS resumed FROM hours
)
SELECT asset_id, reported + INTERVAL 1 HOUR AS first_missing_hour,
       resumed - INTERVAL 1 HOUR AS last_missing_hour,
       date_diff('hour', reported, resumed) - 1 AS missing_hours
FROM steps
WHERE resumed > reported + INTERVAL 1 HOUR
