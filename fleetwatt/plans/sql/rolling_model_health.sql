WITH days AS (
    SELECT DISTINCT asset_id, ts::DATE AS event_date,
           sum(miss::DECIMAL(38, 12)) OVER same_day / count(*) OVER same_day AS day_mae_mw,
           count(*) OVER same_week AS week_rows,
           sum(miss::DECIMAL(38, 12)) OVER same_week / week_rows AS week_mae_mw
    FROM ${scored_forecasts}
    WINDOW same_day AS (PARTITION BY asset_id, ts::DATE),
           same_week AS (PARTITION BY asset_id ORDER BY ts::DATE RANGE INTERVAL 6 DAY PRECEDING)
), graded AS (
    SELECT *, CASE WHEN round(week_mae_mw, 3) < 30 THEN 1 WHEN round(week_mae_mw, 3) < 60 THEN 2
                   WHEN round(week_mae_mw, 3) < 100 THEN 3 ELSE 4 END AS grade
    FROM days
)
SELECT * EXCLUDE (grade), ['EXCELLENT', 'GOOD', 'WARNING', 'POOR'][grade] AS health,
       (grade > lag(grade) OVER (PARTITION BY asset_id ORDER BY event_date)) IS TRUE AS worsened
FROM graded
