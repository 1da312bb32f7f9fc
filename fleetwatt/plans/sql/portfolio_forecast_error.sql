WITH latest AS (
    SELECT *, date_trunc('hour', ts + INTERVAL 24 HOUR) AS delivery_hour
    FROM ${scored_forecasts}
    QUALIFY row_number() OVER (PARTITION BY asset_id, delivery_hour ORDER BY ts DESC) = 1
)
SELECT delivery_hour, asset_type, count(*) AS asset_count, sum(y) AS actual_mw,
       sum(p) AS prediction_mw, sum(p - y) AS net_error_mw, sum(miss) AS gross_error_mw
FROM latest
GROUP BY ALL
