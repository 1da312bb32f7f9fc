SELECT row_number() OVER (ORDER BY asset_id, ts)::INTEGER AS row_no, ts, asset_id,
       y AS actual_mw, p AS prediction_mw, miss AS absolute_error_mw
FROM (FROM ${scored_forecasts} ORDER BY asset_id DESC, ts DESC LIMIT 25)
