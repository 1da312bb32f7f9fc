WITH runs AS (
    SELECT document ->> 'asset_id' AS asset_id, run_id,
           try_cast(document ->> 'mae_mw' AS DOUBLE) AS mae_mw
    FROM (
        SELECT max(run_id) AS run_id, try_cast(metadata_json AS JSON) AS document
        FROM model_runs GROUP BY metadata_json
    )
    WHERE json_type(document, 'asset_id') = 'VARCHAR'
), newest AS (
    SELECT *, lag(run_id) OVER history AS previous_run_id,
           lag(mae_mw) OVER history AS previous_mae_mw
    FROM runs
    WINDOW history AS (PARTITION BY asset_id ORDER BY run_id)
    QUALIFY lead(run_id) OVER history IS NULL
)
SELECT *, 100 * (previous_mae_mw - mae_mw) / nullif(previous_mae_mw, 0) AS improvement_pct,
       mae_mw > previous_mae_mw * 1.1e0 AS regressed
FROM newest
WHERE previous_run_id IS NOT NULL
