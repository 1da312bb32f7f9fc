WITH hours AS (
    SELECT asset_id, date_trunc('hour', ts) AS hour_start,
           avg(power_mw) AS energy, avg(market_price_eur_mwh) AS price
    FROM ${kept_readings}
    WHERE power_mw + market_price_eur_mwh IS NOT NULL
    GROUP BY ALL
)
SELECT asset_id, hour_start::DATE AS event_date, count(*) AS hour_count, sum(energy) AS energy_mwh,
       sum(energy * price) AS revenue_eur, avg(energy) / max(capacity_mw) AS capacity_factor
FROM hours LEFT JOIN ${capacities} USING (asset_id)
GROUP BY 1, 2
