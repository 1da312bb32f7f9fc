WITH scoped AS (
    SELECT unnest(['asset', 'overall']) AS scope, unnest([asset_id, 'ALL']) AS asset_id, miss,
           abs(y - capacity * CASE WHEN v BETWEEN 12 AND 25 THEN 1
                                   WHEN v BETWEEN 3 AND 12 THEN pow((v - 3) / 9, 3)
                                   ELSE 0 END) AS physics_miss
    FROM ${wind_forecasts}
    WHERE v + miss IS NOT NULL
)
SELECT scope, asset_id, count(*) AS row_count,
       avg(physics_miss) AS physics_mae_mw, sqrt(avg(pow(physics_miss, 2))) AS physics_rmse_mw,
       avg(miss) AS model_mae_mw, sqrt(avg(miss * miss)) AS model_rmse_mw,
       physics_mae_mw - model_mae_mw AS mae_improvement_mw,
       physics_rmse_mw - model_rmse_mw AS rmse_improvement_mw,
       100 * mae_improvement_mw / nullif(physics_mae_mw, 0) AS mae_improvement_pct,
       100 * rmse_improvement_mw / nullif(physics_rmse_mw, 0) AS rmse_improvement_pct
FROM scoped
GROUP BY scope, asset_id
