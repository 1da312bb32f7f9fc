WITH landed AS (SELECT * EXCLUDE (reading_id, asset_type) FROM ${silver_observations}),
delivered AS (SELECT * EXCLUDE (record_no) FROM ${delivered_readings})
SELECT *, 'kept' AS outcome, NULL::BIGINT AS file_id
FROM landed ANTI JOIN delivered USING (ts, asset_id)
UNION ALL BY NAME
SELECT *, 'updated' AS outcome FROM delivered SEMI JOIN landed USING (ts, asset_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome FROM delivered ANTI JOIN landed USING (ts, asset_id)
