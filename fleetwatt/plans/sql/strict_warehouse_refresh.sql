WITH files AS (
    SELECT count(*) AS total, count(*) FILTER (accepted) AS valid,
           coalesce(sum(row_count) FILTER (accepted), 0)::BIGINT AS bronze_rows
    FROM ${csv_delivery_validation}
), silver AS (
    SELECT count(*) AS silver_rows,
           count(DISTINCT (ts, split_part(asset_id, '_', 1))) AS mart_rows,
           coalesce(sum(power_mw), 0) AS mart_power_mw
    FROM ${delivered_readings}
)
SELECT load_no, if(load_no = 1, valid, total) AS file_count, file_count - valid AS rejected_files,
       rejected_files = 0 AND bronze_rows > 0 AS published, bronze_rows, silver.*
FROM (VALUES (1), (2)) AS loads(load_no), files, silver
