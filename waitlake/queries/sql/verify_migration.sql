WITH lines AS (
    SELECT obs_date, store_id, obs_time, wait_data, actual_wait_data, calls_data, new_tickets_data FROM legacy_lines
), kept AS (
    SELECT obs_date, store_id, obs_time, wait_data, actual_wait_data, calls_data, new_tickets_data FROM stored_rows
), tagged AS (
    SELECT 'legacy' AS tag, * FROM lines
    UNION ALL SELECT 'stored', * FROM kept
    UNION ALL SELECT 'missing', * FROM (SELECT * FROM lines EXCEPT ALL SELECT * FROM kept)
    UNION ALL SELECT 'extra', * FROM (SELECT * FROM kept EXCEPT ALL SELECT * FROM lines)
)
SELECT obs_date, store_id, count(*) FILTER (tag = 'legacy') AS legacy_rows, count(*) FILTER (tag = 'stored') AS stored_rows,
    count(*) FILTER (tag = 'missing') AS missing_rows, count(*) FILTER (tag = 'extra') AS extra_rows,
    missing_rows = 0 AS safe_to_delete
FROM (SELECT DISTINCT obs_date, store_id FROM legacy_states JOIN listed_days USING (obs_date) WHERE state = 'ok')
LEFT JOIN tagged USING (obs_date, store_id)
GROUP BY obs_date, store_id
