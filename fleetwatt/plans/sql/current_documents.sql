-- Each asset's newest usable document, its whole importance entries and the top one's position.
WITH newest AS (
    SELECT run_id, document, document ->> 'asset_id' AS asset_id,
           count(*) OVER (PARTITION BY asset_id) AS run_count
    FROM (SELECT run_id, try_cast(metadata_json AS JSON) AS document FROM model_runs)
    WHERE json_type(document, 'asset_id') = 'VARCHAR'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY asset_id)
)
SELECT *,
       list_filter(
           from_json(document -> 'feature_importance',
                     '[{"feature": "VARCHAR", "importance": "DOUBLE"}]'),
           lambda entry: entry.feature IS NOT NULL AND entry.importance IS NOT NULL
       ) AS entries,
       list_transform(entries, lambda entry: entry.importance) AS importances,
       list_position(importances, list_max(importances)) AS top
FROM newest
