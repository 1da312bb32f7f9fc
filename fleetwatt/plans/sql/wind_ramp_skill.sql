WITH hourly AS (
    SELECT asset_id, capacity, date_trunc('hour', ts) AS hour_start,
           arg_max(y, ts) AS y, arg_max(p, ts) AS p
    FROM ${wind_forecasts}
    WHERE miss IS NOT NULL
    GROUP BY asset_id, capacity, hour_start
), steps AS (
    SELECT later.asset_id,
           abs(later.y - earlier.y) >= 0.3e0 * later.capacity AS happened,
           abs(later.p - earlier.p) >= 0.3e0 * later.capacity AS foreseen,
           (later.y > earlier.y) = (later.p > earlier.p) AS same_way
    FROM hourly AS later
    JOIN hourly AS earlier
        ON earlier.asset_id = later.asset_id
        AND earlier.hour_start = later.hour_start - INTERVAL 1 HOUR
)
SELECT asset_id, count(*) AS hour_count, count(*) FILTER (happened) AS actual_ramps,
       count(*) FILTER (foreseen) AS forecast_ramps,
       count(*) FILTER (happened AND foreseen AND same_way) AS caught_ramps,
       caught_ramps / nullif(actual_ramps, 0) AS recall,
       caught_ramps / nullif(forecast_ramps, 0) AS "precision"
FROM steps
GROUP BY asset_id
