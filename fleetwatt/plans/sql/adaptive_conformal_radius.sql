WITH RECURSIVE days AS (
    SELECT asset_id, capacity, ts::DATE AS event_date, count(*) AS n,
           list(miss ORDER BY miss) AS errors,
           row_number() OVER (PARTITION BY asset_id ORDER BY ts::DATE) AS step
    FROM ${wind_forecasts}
    WHERE miss IS NOT NULL
    GROUP BY asset_id, capacity, ts::DATE
), walk AS (
    SELECT asset_id, 0::BIGINT AS step, NULL::DOUBLE AS radius_mw, NULL::DOUBLE AS coverage,
           errors[least(n, ceil(0.8 * (n + 1))::BIGINT)] AS next_radius_mw
    FROM days
    WHERE step = 1
    UNION ALL
    SELECT asset_id, step, r, hit, least(greatest(r + 0.1 * capacity * (0.8 - hit), 0), capacity)
    FROM (
        SELECT days.*, next_radius_mw AS r,
               len(list_filter(errors, lambda e: e <= next_radius_mw + 0.0000001)) / n AS hit
        FROM walk JOIN days ON days.asset_id = walk.asset_id AND days.step = walk.step + 1
    )
)
SELECT asset_id, event_date, n AS row_count, radius_mw, coverage, next_radius_mw
FROM walk JOIN days USING (asset_id, step)
