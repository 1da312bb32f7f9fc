WITH scoped AS (
    SELECT unnest(['asset', 'overall']) AS scope, unnest([asset_id, 'ALL']) AS asset_id, y - p AS e
    FROM ${wind_forecasts}
    WHERE miss IS NOT NULL
), centred AS (
    SELECT *, median(e) OVER (PARTITION BY scope, asset_id) AS centre FROM scoped
)
SELECT scope, asset_id, count(*) AS error_count, max(centre) AS median_error_mw,
       median(abs(e - centre)) AS mad_mw, 1.4826 * mad_mw < 1 AS used_fallback,
       if(used_fallback, stddev_samp(e), 1.4826 * mad_mw) AS robust_sigma_mw
FROM centred
GROUP BY scope, asset_id
