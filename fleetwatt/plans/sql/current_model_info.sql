SELECT asset_id, run_id, document ->> 'model' AS model,
       from_json(document -> 'features', '["VARCHAR"]') AS features,
       try_cast(document ->> 'mae_mw' AS DOUBLE) AS mae_mw,
       try_cast(document ->> 'rmse_mw' AS DOUBLE) AS rmse_mw,
       try_cast(document ->> 'train_rows' AS BIGINT) AS train_rows,
       try_cast(document ->> 'test_rows' AS BIGINT) AS test_rows,
       entries[top].feature AS top_feature, run_count
FROM ${current_documents}
