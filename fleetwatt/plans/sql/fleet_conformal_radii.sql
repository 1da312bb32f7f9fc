WITH scores AS (
    SELECT regime, count(*) AS n, list(miss ORDER BY miss) AS errors
    FROM (SELECT unnest([wind_regime, 'ALL']) AS regime, miss FROM ${wind_forecasts})
    WHERE regime IS NOT NULL AND miss IS NOT NULL
    GROUP BY regime
)
SELECT regime AS wind_regime, coverage_pct, n AS score_count,
       least(n, ((n + 1) * coverage_pct + 99) // 100) AS score_rank, errors[score_rank] AS radius_mw
FROM (SELECT *, unnest([50, 80, 90, 95]) AS coverage_pct FROM scores)
