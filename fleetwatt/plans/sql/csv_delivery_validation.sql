WITH headers AS (
    SELECT file_id,
           list_filter(
               ['asset_id', 'cloud_cover', 'grid_imbalance', 'market_price_eur_mwh', 'power_mw',
                'state_of_charge', 'temperature_c', 'timestamp', 'wind_speed_ms'],
               lambda name: NOT list_contains(coalesce(fields, []), name)
           ) AS missing_columns,
           len(missing_columns) = 0 AS whole
    FROM observation_files
    LEFT JOIN (FROM ${delivered_lines} WHERE record_no = 0) USING (file_id)
), counts AS (
    SELECT file_id, count(*) AS records,
           count(*) FILTER (ts IS NULL OR asset_id IS NULL OR market_price_eur_mwh IS NULL
                            OR (cloud_cover BETWEEN 0 AND 1) IS NOT TRUE) AS bad,
           count(*) - count(DISTINCT (ts, asset_id)) AS duplicates,
           9 * count(*) - count(ts) - count(asset_id) - count(temperature_c) - count(wind_speed_ms)
               - count(cloud_cover) - count(market_price_eur_mwh) - count(grid_imbalance)
               - count(power_mw) - count(state_of_charge) AS blanks
    FROM ${csv_observation_scan}
    GROUP BY file_id
)
SELECT file_id, missing_columns, coalesce(records, 0) AS row_count,
       if(whole, coalesce(bad, 0), NULL) AS bad_rows,
       if(whole, coalesce(duplicates, 0), NULL) AS duplicate_rows,
       if(whole, coalesce(blanks, 0), NULL) AS null_cells,
       whole AND coalesce(bad, 0) = 0 AS accepted
FROM headers LEFT JOIN counts USING (file_id)
