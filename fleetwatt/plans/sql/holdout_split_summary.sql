WITH sides AS (
    SELECT asset_id, ts,
           ts <= quantile_cont(ts, 0.8) OVER () AS by_fleet,
           ts <= quantile_cont(ts, 0.8) OVER asset AS by_own,
           row_number() OVER (asset ORDER BY ts) <= floor(0.8 * count(*) OVER asset) AS by_position
    FROM ${kept_readings}
    WINDOW asset AS (PARTITION BY asset_id)
)
SELECT asset_id, count(*) AS row_count,
       count(*) FILTER (by_fleet) AS fleet_train_rows, max(ts) FILTER (by_fleet) AS fleet_last_ts,
       count(*) FILTER (by_own) AS own_train_rows, max(ts) FILTER (by_own) AS own_last_ts,
       count(*) FILTER (by_position) AS positional_train_rows,
       max(ts) FILTER (by_position) AS positional_last_ts
FROM sides
GROUP BY asset_id
