-- Every wind forecast with its quantiles and risk level. 0.6744... is the normal's 0.75 quantile.
WITH sigmas AS (
    SELECT asset_id, robust_sigma_mw AS sigma, 1.2815515655 * sigma AS reach
    FROM ${robust_error_sigma}
    WHERE scope = 'asset'
)
SELECT *, if(p + sigma IS NULL, NULL, least(greatest(p - reach, 0), capacity)) AS p10,
       if(p IS NULL, NULL, least(greatest(p, 0), capacity)) AS p50,
       if(p + sigma IS NULL, NULL, least(greatest(p + reach, 0), capacity)) AS p90,
       1 - (p90 - p10) / capacity AS confidence,
       (0.25 * capacity - p50) / if(sigma < 1, 1, sigma) AS z,
       CASE WHEN z IS NULL THEN NULL WHEN z >= 0.6744897501960817 THEN 1 WHEN z >= 0 THEN 2
            WHEN confidence < 0.3 THEN 3 WHEN confidence < 0.5 THEN 4 ELSE 5 END AS level
FROM ${wind_forecasts} LEFT JOIN sigmas USING (asset_id)
