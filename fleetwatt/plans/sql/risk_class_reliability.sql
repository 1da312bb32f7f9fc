WITH judged AS (
    SELECT risk_class, prob_low_generation,
           (target_power_mw <= 0.25 * coalesce(capacity_mw, 1100))::INTEGER AS low
    FROM ${wind_risk_dispatch} LEFT JOIN ${capacities} USING (asset_id)
    WHERE risk_class IS NOT NULL AND target_power_mw IS NOT NULL
)
SELECT risk_class, count(*) AS row_count, avg(prob_low_generation) AS stated_probability,
       avg(low) AS observed_frequency, avg(pow(prob_low_generation - low, 2)) AS brier_score
FROM judged
GROUP BY risk_class
