WITH keys AS (
    SELECT asset_id, ts, count(*) AS versions,
           first(received_at ORDER BY reading_id) AS first_received,
           first(power_mw ORDER BY reading_id) AS first_power,
           last(power_mw ORDER BY reading_id) AS last_power
    FROM ${clean_observations}
    WHERE ts IS NOT NULL AND asset_id IS NOT NULL
    GROUP BY asset_id, ts
)
SELECT asset_id, ts::DATE AS event_date, count(*) AS key_count,
       sum(versions - 1)::BIGINT AS superseded_rows,
       count(*) FILTER (first_received > ts + INTERVAL 24 HOUR) AS late_keys,
       count(*) FILTER (first_power IS DISTINCT FROM last_power) AS corrected_keys,
       coalesce(sum(abs(last_power - first_power)), 0) AS power_moved_mw
FROM keys
GROUP BY 1, 2
