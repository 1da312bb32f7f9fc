SELECT asset_id, ts, power_mw, hour, dayofweek, power_mw_lag_1, power_mw_lag_24,
       market_price_eur_mwh_lag_1, power_roll_6, price_roll_6, ready
FROM ${reading_history}
QUALIFY ts = max(ts) OVER (PARTITION BY asset_id)
