SELECT row_number() OVER (ORDER BY miss DESC, ts, asset_id)::INTEGER AS error_rank, ts, asset_id,
       y AS actual_mw, p AS prediction_mw, miss AS absolute_error_mw
FROM ${scored_forecasts}
QUALIFY error_rank <= 20
