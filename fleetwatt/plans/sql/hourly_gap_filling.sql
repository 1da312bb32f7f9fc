WITH readings AS (
    SELECT * REPLACE (date_trunc('hour', ts) AS ts) FROM ${kept_readings}
), observed AS (
    SELECT asset_id, ts, measure, avg(amount) AS amount
    FROM readings UNPIVOT (amount FOR measure IN (
        temperature_c, wind_speed_ms, cloud_cover, market_price_eur_mwh, grid_imbalance, power_mw,
        state_of_charge
    ))
    GROUP BY ALL
), spans AS (
    SELECT *, lead(amount) OVER series AS next_amount,
           ((epoch(lead(ts) OVER series) - epoch(ts)) / 3600)::BIGINT AS hours
    FROM observed
    WINDOW series AS (PARTITION BY asset_id, measure ORDER BY ts)
), cells AS (
    SELECT *, false AS filled FROM observed
    UNION ALL
    SELECT asset_id, ts + to_hours(step), measure, amount + (next_amount - amount) * step / hours, true
    FROM spans JOIN range(1, 7) AS steps(step) ON step < hours AND hours <= 7
), grid AS (
    SELECT asset_id, ts, list(measure ORDER BY measure) FILTER (filled) AS filled_measures,
           max(amount) FILTER (measure = 'temperature_c') AS temperature_c,
           max(amount) FILTER (measure = 'wind_speed_ms') AS wind_speed_ms,
           max(amount) FILTER (measure = 'cloud_cover') AS cloud_cover,
           max(amount) FILTER (measure = 'market_price_eur_mwh') AS market_price_eur_mwh,
           max(amount) FILTER (measure = 'grid_imbalance') AS grid_imbalance,
           max(amount) FILTER (measure = 'power_mw') AS power_mw,
           max(amount) FILTER (measure = 'state_of_charge') AS state_of_charge
    FROM cells
    GROUP BY ALL
), counts AS (
    SELECT asset_id, ts, count(*) AS reading_count FROM readings GROUP BY ALL
)
SELECT * REPLACE (
    coalesce(reading_count, 0) AS reading_count, coalesce(filled_measures, []) AS filled_measures
)
FROM counts FULL JOIN grid USING (asset_id, ts)
