WITH alerts AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY asset_id ORDER BY ts) + INTERVAL 90 MINUTE AS opens
    FROM ${wind_quantiles}
    WHERE sigma IS NOT NULL AND p50 <= 0.25 * capacity
), episodes AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY asset_id ORDER BY ts) AS episode
    FROM alerts
)
SELECT asset_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS alert_count,
       count(*) FILTER (level = 1) AS critical_count, min(p50) AS min_p50_mw
FROM episodes
GROUP BY asset_id, episode
