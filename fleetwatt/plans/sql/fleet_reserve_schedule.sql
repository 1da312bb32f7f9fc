WITH latest AS (
    SELECT *, date_trunc('hour', ts + INTERVAL 24 HOUR) AS delivery_hour,
           p50 <= 0.25 * capacity AS reserve
    FROM ${wind_quantiles}
    WHERE p + sigma IS NOT NULL
    QUALIFY ts = max(ts) OVER (PARTITION BY asset_id, delivery_hour)
)
SELECT delivery_hour, count(*) AS asset_count, sum(p10) AS total_p10_mw, sum(p50) AS total_p50_mw,
       sum(p90) AS total_p90_mw, count(*) FILTER (reserve) AS reserve_assets,
       sum(if(reserve, p50 - p10, 0)) AS reserve_downside_mw
FROM latest
GROUP BY delivery_hour
