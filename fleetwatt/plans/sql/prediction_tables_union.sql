SELECT asset_id, if(count(ts) > 0, 'LOADED', 'MISSING') AS status, count(ts) AS row_count,
       count(*) FILTER (isfinite(target_power_mw_24h) AND isfinite(prediction_mw)) AS usable_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM assets LEFT JOIN day_ahead_log USING (asset_id)
GROUP BY asset_id
