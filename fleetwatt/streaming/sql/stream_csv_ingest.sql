SELECT asset_id, ts::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT file_id) AS file_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM ${csv_observation_scan}
WHERE file_id IN (SELECT file_id FROM ${csv_delivery_validation} WHERE accepted)
GROUP BY 1, 2
