WITH scoped AS (
    SELECT unnest(['asset', 'overall']) AS scope, unnest([asset_id, 'ALL']) AS asset_id,
           y, p10, p50, p90
    FROM ${wind_quantiles}
    WHERE y + p10 IS NOT NULL
)
SELECT scope, asset_id, count(*) AS row_count,
       avg(abs(y - p10) * if(y < p10, 0.9, 0.1)) AS p10_loss_mw,
       avg((y < p10)::INTEGER) AS share_below_p10,
       avg(abs(y - p50) * 0.5) AS p50_loss_mw,
       avg((y < p50)::INTEGER) AS share_below_p50,
       avg(abs(y - p90) * if(y < p90, 0.1, 0.9)) AS p90_loss_mw,
       avg((y < p90)::INTEGER) AS share_below_p90
FROM scoped
GROUP BY scope, asset_id
