WITH farms AS (
    SELECT *, least(greatest(1 - 0.003 * (temperature_c - 15), 0.9), 1.1) AS density
    FROM ${wind_readings}
)
SELECT ts, asset_id, capacity AS capacity_mw, curve AS wind_power_curve_factor, power_mw,
       if(temperature_c IS NULL, NULL, least(capacity * curve * density, capacity))
           AS expected_power_mw,
       power_mw - expected_power_mw AS deviation_mw
FROM farms
