SELECT ts, asset_id, reading_id, asset_type, ts::DATE AS event_date,
       * EXCLUDE (ts, asset_id, reading_id, asset_type)
FROM ${silver_observations}
JOIN (SELECT ts, asset_id, count(*) AS version_count FROM energy_observations GROUP BY ALL)
    USING (ts, asset_id)
