-- Wind farms' kept readings with capacity and the standard curve at the observed speed.
SELECT ts, asset_id, wind_speed_ms AS v, temperature_c, power_mw,
       coalesce(capacity_mw, 1100) AS capacity,
       CASE WHEN v BETWEEN 12 AND 25 THEN 1
            WHEN v BETWEEN 3 AND 12 THEN pow((v - 3) / 9, 3)
            ELSE 0 END AS curve
FROM ${kept_readings} LEFT JOIN ${capacities} USING (asset_id)
WHERE asset_id ^@ 'WIND_'
