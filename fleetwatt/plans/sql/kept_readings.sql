-- The last received reading per asset and instant.
SELECT *
FROM ${clean_observations}
WHERE ts IS NOT NULL AND asset_id IS NOT NULL
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY asset_id, ts)
