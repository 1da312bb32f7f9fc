SELECT asset_id, count(*) AS labelled_rows, count(*) FILTER (hours <> 24) AS off_horizon_rows,
       min(hours) AS min_horizon_hours, avg(hours) AS mean_horizon_hours,
       max(hours) AS max_horizon_hours
FROM (SELECT asset_id, (epoch_us(target_ts) - epoch_us(ts)) / 3600e6 AS hours FROM ${labelled_rows})
WHERE hours IS NOT NULL
GROUP BY asset_id
