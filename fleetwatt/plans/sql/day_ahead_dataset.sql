WITH chosen AS (
    SELECT ts, asset_id, temperature_forecast_c, wind_speed_forecast_ms, cloud_cover_forecast,
           market_price_eur_mwh, grid_imbalance, hour, dayofweek, power_mw_lag_1, power_mw_lag_24,
           power_roll_6, price_roll_6, power_mw, target_power_mw_24h, target_ts
    FROM ${labelled_rows}
)
SELECT *, if(ts <= quantile_cont(ts, 0.8) OVER (), 'train', 'test') AS split
FROM chosen
WHERE COLUMNS(*) IS NOT NULL
