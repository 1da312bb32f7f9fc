WITH chosen AS (
    SELECT ts, asset_id, temperature_forecast_c, wind_speed_forecast_ms, cloud_cover_forecast,
           CASE WHEN wind_speed_forecast_ms BETWEEN 12 AND 25 THEN 1
                WHEN wind_speed_forecast_ms BETWEEN 3 AND 12
                    THEN pow((wind_speed_forecast_ms - 3) / 9, 3)
                ELSE 0 END AS wind_power_curve_factor,
           power_mw_lag_1 / coalesce(capacity_mw, 1100) AS historical_capacity_factor,
           power_mw_lag_24 / coalesce(capacity_mw, 1100) AS historical_capacity_factor_24h,
           power_roll_6, hour, dayofweek, market_price_eur_mwh, grid_imbalance,
           coalesce(capacity_mw, 1100) * wind_power_curve_factor AS physics_wind_power_mw,
           target_power_mw_24h
    FROM ${labelled_rows} LEFT JOIN ${capacities} USING (asset_id)
    WHERE asset_id ^@ 'WIND_'
)
SELECT *, if(ts <= quantile_cont(ts, 0.8) OVER (), 'train', 'test') AS split
FROM chosen
WHERE COLUMNS(*) IS NOT NULL
