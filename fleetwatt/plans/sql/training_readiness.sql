WITH steps AS (
    SELECT asset_id, 'listed' AS step FROM assets
    UNION ALL SELECT asset_id, 'reading' FROM ${kept_readings}
    UNION ALL SELECT asset_id, 'feature' FROM ${feature_table}
    UNION ALL SELECT asset_id, if(complete_for_type, 'complete', 'joined') FROM ${labelled_rows}
)
SELECT asset_id, count(*) FILTER (step = 'reading') AS readings,
       count(*) FILTER (step = 'feature') AS feature_rows,
       count(*) FILTER (step IN ('joined', 'complete')) AS joined_rows,
       count(*) FILTER (step = 'complete') AS complete_rows,
       complete_rows >= 100 AS ready
FROM steps
WHERE regexp_matches(asset_id, '^(SOLAR|WIND|BATTERY)_')
GROUP BY asset_id
