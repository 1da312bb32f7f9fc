SELECT risk_class, dispatch_recommendation, count(*) AS row_count,
       count(DISTINCT asset_id) AS asset_count,
       row_number() OVER (ORDER BY count(*) DESC, risk_class)::INTEGER AS frequency_rank
FROM ${wind_risk_dispatch}
WHERE risk_class IS NOT NULL
GROUP BY risk_class, dispatch_recommendation
