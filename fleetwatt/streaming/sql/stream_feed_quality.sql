SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS row_count,
       count(*) - count(ts) AS null_ts,
       count(*) - count(asset_id) AS null_asset_id,
       count(*) - count(market_price_eur_mwh) AS null_price,
       count(*) FILTER ((cloud_cover BETWEEN 0 AND 1) IS NOT TRUE) AS bad_cloud_cover,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS late_rows,
       min(ts) AS oldest_ts
FROM ${clean_observations}
GROUP BY arrival_hour
