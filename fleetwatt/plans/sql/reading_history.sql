-- Every kept reading with its features, null where its history is too short.
SELECT *, hour(ts)::INTEGER AS hour, (isodow(ts) - 1)::INTEGER AS dayofweek,
       lag(power_mw) OVER series AS power_mw_lag_1,
       lag(power_mw, 24) OVER series AS power_mw_lag_24,
       lag(market_price_eur_mwh) OVER series AS market_price_eur_mwh_lag_1,
       if(count(power_mw) OVER six = 6, avg(power_mw) OVER six, NULL) AS power_roll_6,
       if(count(market_price_eur_mwh) OVER six = 6, avg(market_price_eur_mwh) OVER six, NULL)
           AS price_roll_6,
       power_mw + power_mw_lag_24 + power_roll_6 + price_roll_6 IS NOT NULL AS ready
FROM ${kept_readings}
WINDOW series AS (PARTITION BY asset_id ORDER BY ts),
       six AS (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
