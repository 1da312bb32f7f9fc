WITH cleaned AS (
    SELECT ts, asset_id, if(isfinite(power_mw), power_mw, NULL) AS power_mw,
           if(isfinite(target_power_mw_24h), target_power_mw_24h, NULL) AS target_power_mw_24h,
           if(isfinite(prediction_mw), prediction_mw, NULL) AS prediction_mw
    FROM day_ahead_log
)
SELECT *, prediction_mw - target_power_mw_24h AS error_mw, abs(error_mw) AS absolute_error_mw,
       100 * absolute_error_mw / greatest(abs(target_power_mw_24h), 1) AS error_pct
FROM cleaned
