SELECT ts, asset_id, * EXCLUDE (ts, asset_id, batch_id, received_at),
       split_part(asset_id, '_', 1) AS asset_type, ts::DATE AS event_date
FROM energy_observations
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY asset_id, ts)
