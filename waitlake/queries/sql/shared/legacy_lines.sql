-- The typed data lines of the ok files.
SELECT file_path, line_no, obs_date, region, store_id, store_name,
    max(field) FILTER (column_name = 'time') AS obs_time,
    try_cast(max(field) FILTER (column_name = 'wait_data') AS BIGINT) AS wait_data,
    try_cast(max(field) FILTER (column_name = 'actual_wait_data') AS BIGINT) AS actual_wait_data,
    nullif(try_cast(max(field) FILTER (column_name = 'calls_data') AS DOUBLE), 'NaN'::DOUBLE) AS calls_data,
    nullif(try_cast(max(field) FILTER (column_name = 'new_tickets_data') AS DOUBLE), 'NaN'::DOUBLE) AS new_tickets_data,
    string_agg(column_name || '=' || field, ';' ORDER BY column_name) FILTER (
        column_name NOT IN ('time', 'wait_data', 'actual_wait_data', 'calls_data', 'new_tickets_data')) AS extra_fields
FROM legacy_fields
JOIN legacy_states USING (file_path)
WHERE state = 'ok'
GROUP BY ALL
