WITH newest AS (
    SELECT *, date_trunc('hour', ts) AS hour_start
    FROM ${kept_readings}
    QUALIFY ts = max(ts) OVER (PARTITION BY asset_id, hour_start)
)
SELECT hour_start, asset_type, count(*) AS asset_count,
       coalesce(sum(power_mw), 0) AS total_power_mw,
       avg(market_price_eur_mwh) AS avg_market_price, avg(wind_speed_ms) AS avg_wind_speed_ms
FROM newest
GROUP BY ALL
