WITH batteries AS (
    SELECT *, coalesce(capacity_mw, 50) AS capacity,
           -(0.55 * (market_price_eur_mwh - 72) + 25 * grid_imbalance) AS response
    FROM ${kept_readings} LEFT JOIN ${capacities} USING (asset_id)
    WHERE asset_id ^@ 'BATTERY_'
)
SELECT ts, asset_id, capacity AS capacity_mw, power_mw,
       if(abs(response) > capacity, sign(response) * capacity, response) AS expected_power_mw,
       power_mw - expected_power_mw AS deviation_mw
FROM batteries
