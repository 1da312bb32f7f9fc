-- Each farm's radius for each of the four regimes.
WITH radii AS (
    SELECT asset_id, regime, count(*) AS size,
           list(miss ORDER BY miss NULLS LAST)
               [least(count(miss), ceil(0.8 * (count(miss) + 1))::BIGINT)] AS radius
    FROM (SELECT *, unnest([wind_regime, 'ALL']) AS regime
          FROM ${positional_split} WHERE calibrates)
    GROUP BY asset_id, regime
), regimes AS (
    SELECT asset_id, unnest(['LOW', 'MEDIUM', 'HIGH', 'EXTREME']) AS regime
    FROM (SELECT DISTINCT asset_id FROM wind_forecast_log)
)
SELECT asset_id, regimes.regime AS wind_regime, coalesce(own.size, 0) AS calibration_rows,
       coalesce(if(calibration_rows >= 10, own.radius, overall.radius), 0) AS r
FROM regimes
LEFT JOIN radii AS own USING (asset_id, regime)
LEFT JOIN (FROM radii WHERE regime = 'ALL') AS overall USING (asset_id)
