SELECT asset_id,
       row_number() OVER (PARTITION BY asset_id ORDER BY miss DESC, ts)::INTEGER AS error_rank,
       ts, y AS actual_mw, p AS prediction_mw, miss AS absolute_error_mw
FROM ${scored_forecasts}
QUALIFY error_rank <= 10
