-- Wind forecasts, of which each farm's first 80% calibrate.
SELECT *, row_number() OVER (farm ORDER BY ts) <= floor(0.8 * count(*) OVER farm) AS calibrates
FROM ${wind_forecasts}
WINDOW farm AS (PARTITION BY asset_id)
