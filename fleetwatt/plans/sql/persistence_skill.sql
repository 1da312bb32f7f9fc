WITH compared AS (
    SELECT *, abs(y - power_mw) AS naive_miss,
           avg(miss - naive_miss) OVER (PARTITION BY asset_id, ts::DATE) > 0.000001 AS worse
    FROM ${scored_forecasts}
    WHERE isfinite(power_mw)
)
SELECT asset_type, ts::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT asset_id) AS asset_count,
       avg(miss) AS model_mae_mw, avg(naive_miss) AS persistence_mae_mw,
       100 * (persistence_mae_mw - model_mae_mw) / nullif(persistence_mae_mw, 0) AS improvement_pct,
       count(DISTINCT asset_id) FILTER (worse) AS worse_assets
FROM compared
GROUP BY 1, 2
