WITH hours AS (
    SELECT asset_id, date_trunc('hour', ts + INTERVAL 24 HOURS) AS delivery_hour,
           arg_max(p - y, ts) AS missing
    FROM ${scored_forecasts}
    GROUP BY 1, 2
), prices AS (
    SELECT asset_id, ts AS delivery_hour,
           if(isfinite(market_price_eur_mwh), market_price_eur_mwh, NULL) AS price
    FROM settlement_prices
    QUALIFY price_id = max(price_id) OVER (PARTITION BY asset_id, ts)
)
SELECT asset_id, delivery_hour::DATE AS delivery_date, count(*) AS hour_count,
       count(*) - count(price) AS unpriced_hours,
       coalesce(sum(greatest(missing, 0)) FILTER (price IS NOT NULL), 0) AS shortfall_mwh,
       coalesce(sum(greatest(-missing, 0)) FILTER (price IS NOT NULL), 0) AS surplus_mwh,
       coalesce(sum(missing * price), 0) AS net_cost_eur,
       coalesce(sum(abs(missing * price)), 0) AS gross_cost_eur
FROM hours LEFT JOIN prices USING (asset_id, delivery_hour)
GROUP BY 1, 2
