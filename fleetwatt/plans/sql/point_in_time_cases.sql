-- Every case of the point-in-time backtest, with the weather and the reading known at its cutoff.
WITH cases AS (
    SELECT ts, asset_id, power_mw AS target_power_mw, ts - INTERVAL 24 HOURS AS cutoff,
           greatest(ts, received_at) AS target_known_at
    FROM ${kept_readings}
    WHERE ts = date_trunc('hour', ts) AND power_mw IS NOT NULL
), looked_up AS (
    SELECT *, (
        SELECT max(weather_id) FROM weather_forecast AS w JOIN weather_issues USING (weather_id)
        WHERE w.asset_id = cases.asset_id AND w.ts = cases.ts AND issued_at <= cutoff
    ) AS weather_id, (
        SELECT max({'ts': r.ts, 'id': reading_id, 'power': power_mw})
        FROM ${clean_observations} AS r
        WHERE r.asset_id = cases.asset_id AND power_mw IS NOT NULL
          AND r.ts <= cutoff AND received_at <= cutoff
    ) AS known
    FROM cases
)
SELECT * EXCLUDE (known), known.ts AS known_ts, known.power AS known_power_mw,
       quantile_cont(ts, 0.8) OVER () AS trained_at
FROM looked_up
