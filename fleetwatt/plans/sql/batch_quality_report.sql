SELECT batch_id, count(*) AS row_count,
       count(*) - count(ts) AS null_ts,
       count(*) - count(asset_id) AS null_asset_id,
       count(*) - count(market_price_eur_mwh) AS null_price,
       count(*) FILTER ((cloud_cover BETWEEN 0 AND 1) IS NOT TRUE) AS bad_cloud_cover,
       count(*) - count(DISTINCT (ts, asset_id)) AS duplicate_rows,
       9 * count(*) - count(ts) - count(asset_id) - count(temperature_c) - count(wind_speed_ms)
           - count(cloud_cover) - count(market_price_eur_mwh) - count(grid_imbalance)
           - count(power_mw) - count(state_of_charge) AS null_cells,
       null_ts + null_asset_id + null_price + bad_cloud_cover = 0 AS accepted
FROM ${clean_observations}
GROUP BY batch_id
