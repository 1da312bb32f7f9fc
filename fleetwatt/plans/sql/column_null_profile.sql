SELECT split_part(asset_id, '_', 1) AS asset_type, measure, count(*) AS row_count,
       count(*) FILTER (value IS NULL OR isnan(value)) AS missing_count,
       count(*) FILTER (isinf(value)) AS infinite_count,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM energy_observations UNPIVOT INCLUDE NULLS (value FOR measure IN (
    temperature_c, wind_speed_ms, cloud_cover, market_price_eur_mwh, grid_imbalance, power_mw,
    state_of_charge
))
GROUP BY ALL
