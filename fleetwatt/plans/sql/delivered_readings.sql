-- The last accepted record per asset and instant.
SELECT *
FROM ${csv_observation_scan}
WHERE file_id IN (SELECT file_id FROM ${csv_delivery_validation} WHERE accepted)
QUALIFY row_number() OVER (PARTITION BY asset_id, ts ORDER BY file_id DESC, record_no DESC) = 1
