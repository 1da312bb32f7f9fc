WITH features AS (
    SELECT split_part(asset_id, '_', 1) AS asset_type, feature, count(*) AS entry_count,
           avg(importance) AS mean_importance, count(*) FILTER (is_top) AS first_place_count
    FROM ${importance_entries}
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking::INTEGER AS feature_rank
FROM features
WINDOW ranking AS (PARTITION BY asset_type ORDER BY round(mean_importance, 9) DESC, feature)
