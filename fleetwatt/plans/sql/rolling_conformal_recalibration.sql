WITH scored AS (SELECT *, ts::DATE AS event_date FROM ${wind_forecasts} WHERE miss IS NOT NULL),
radii AS (
    SELECT today.asset_id, today.event_date, count(*) AS n,
           list(miss ORDER BY miss)[least(n, ceil(0.8 * (n + 1))::BIGINT)] AS r
    FROM (SELECT DISTINCT asset_id, event_date FROM scored) AS today
    JOIN scored AS past ON past.asset_id = today.asset_id
        AND past.event_date BETWEEN today.event_date - 8 AND today.event_date - 2
    GROUP BY today.asset_id, today.event_date
    HAVING n >= 10
)
SELECT asset_id, event_date, n AS calibration_rows, r AS radius_mw, count(*) AS test_rows,
       100 * avg((y BETWEEN greatest(p - r, 0) AND least(p + r, capacity))::INTEGER) AS coverage_pct
FROM scored JOIN radii USING (asset_id, event_date)
GROUP BY asset_id, event_date, n, r
