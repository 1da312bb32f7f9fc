WITH lines AS ${delivered_lines},
cells AS (
    SELECT record.file_id, record.record_no, name,
           nullif(record.fields[list_position(header.fields, name)], '') AS cell,
           if(isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS number
    FROM lines AS record
    JOIN lines AS header ON header.file_id = record.file_id AND header.record_no = 0,
         unnest(header.fields) AS names(name)
    WHERE record.record_no > 0
)
SELECT file_id, record_no,
       try_cast(max(cell) FILTER (name = 'timestamp') AS TIMESTAMPTZ) AS ts,
       max(cell) FILTER (name = 'asset_id') AS asset_id,
       max(number) FILTER (name = 'temperature_c') AS temperature_c,
       max(number) FILTER (name = 'wind_speed_ms') AS wind_speed_ms,
       max(number) FILTER (name = 'cloud_cover') AS cloud_cover,
       max(number) FILTER (name = 'market_price_eur_mwh') AS market_price_eur_mwh,
       max(number) FILTER (name = 'grid_imbalance') AS grid_imbalance,
       max(number) FILTER (name = 'power_mw') AS power_mw,
       max(number) FILTER (name = 'state_of_charge') AS state_of_charge
FROM cells
GROUP BY file_id, record_no
