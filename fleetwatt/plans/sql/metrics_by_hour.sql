WITH scoped AS (
    SELECT unnest(['asset', 'overall']) AS scope, unnest([asset_id, 'ALL']) AS asset_id, ts, miss
    FROM ${scored_forecasts}
)
SELECT scope, asset_id, hour(ts)::INTEGER AS hour, count(*) AS row_count, avg(miss) AS mae_mw,
       sqrt(avg(miss * miss)) AS rmse_mw
FROM scoped
GROUP BY ALL
