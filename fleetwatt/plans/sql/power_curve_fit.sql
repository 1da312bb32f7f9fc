WITH samples AS (
    SELECT *
    FROM ${wind_readings}
    WHERE v + power_mw IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY asset_id) >= 100
), shapes AS (
    SELECT *, low / 2 AS a, high / 2 AS b,
           CASE WHEN v BETWEEN b AND 25 THEN 1
                WHEN v BETWEEN a AND b THEN pow((v - a) / (b - a), 3)
                ELSE 0 END AS f
    FROM (SELECT *, unnest(range(20, 31)) AS high
          FROM (SELECT *, unnest(range(4, 11)) AS low FROM samples))
), ratings AS (
    SELECT asset_id, a, b, greatest(sum(f * power_mw) / nullif(sum(f * f), 0), 0) AS rated
    FROM shapes
    GROUP BY ALL
)
SELECT asset_id, count(*) AS row_count,
       sqrt(avg(pow(power_mw - capacity * curve, 2))) AS standard_rmse_mw,
       a AS cut_in_ms, b AS rated_speed_ms, rated AS rated_power_mw,
       sqrt(avg(pow(power_mw - rated * f, 2))) AS fitted_rmse_mw
FROM shapes JOIN ratings USING (asset_id, a, b)
GROUP BY asset_id, a, b, rated
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY fitted_rmse_mw, a, b) = 1
