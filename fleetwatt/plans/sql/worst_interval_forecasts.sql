SELECT asset_id,
       row_number() OVER (PARTITION BY asset_id ORDER BY miss DESC, ts)::INTEGER AS error_rank,
       ts, y AS actual_mw, p AS forecast_mw, low AS lower_10_mw, high AS upper_90_mw,
       miss AS absolute_error_mw, covered
FROM ${holdout_intervals}
WHERE miss IS NOT NULL
QUALIFY error_rank <= 10
