WITH readings AS (SELECT *, ts <= quantile_cont(ts, 0.8) OVER () AS train FROM ${kept_readings}),
shares AS (
    SELECT asset_type, measure, train, value,
           count(*) FILTER (train) OVER below / count(*) FILTER (train) OVER whole
               - count(*) FILTER (NOT train) OVER below / count(*) FILTER (NOT train) OVER whole
               AS gap
    FROM readings UNPIVOT (value FOR measure IN (
        temperature_c, wind_speed_ms, cloud_cover, market_price_eur_mwh, grid_imbalance, power_mw,
        state_of_charge
    ))
    WINDOW whole AS (PARTITION BY asset_type, measure), below AS (whole ORDER BY value)
)
SELECT asset_type, measure,
       count(*) FILTER (train) AS train_count, count(*) FILTER (NOT train) AS test_count,
       avg(value) FILTER (train) AS train_mean, avg(value) FILTER (NOT train) AS test_mean,
       max(abs(gap)) AS ks_distance
FROM shares
GROUP BY asset_type, measure
HAVING train_count > 0 AND test_count > 0
