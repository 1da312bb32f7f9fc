WITH scoped AS (
    SELECT unnest(['type', 'overall']) AS scope,
           unnest([split_part(asset_id, '_', 1), 'ALL']) AS asset_type,
           mae_mw, rmse_mw, test_rows AS weight
    FROM ${current_model_info}
    WHERE mae_mw + rmse_mw IS NOT NULL AND test_rows > 0
)
SELECT scope, asset_type, count(*) AS model_count, sum(weight)::BIGINT AS test_rows,
       sum(mae_mw * weight) / sum(weight) AS weighted_mae_mw,
       sum(rmse_mw * weight) / sum(weight) AS weighted_rmse_mw
FROM scoped
GROUP BY scope, asset_type
