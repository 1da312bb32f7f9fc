SELECT ts, asset_id, if(ready, 'upsert', 'delete') AS action, power_mw, power_mw_lag_1,
       power_mw_lag_24, market_price_eur_mwh_lag_1, power_roll_6, price_roll_6
FROM ${reading_history}
QUALIFY max(received_at) OVER (PARTITION BY asset_id ORDER BY ts ROWS 24 PRECEDING)
    > (SELECT max(received_at) - INTERVAL 168 HOUR FROM energy_observations)
