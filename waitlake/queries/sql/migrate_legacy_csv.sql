SELECT obs_date, region, store_id, store_name,
    (row_number() OVER (PARTITION BY obs_date, store_id ORDER BY file_path, line_no) - 1)::INT AS seq,
    obs_time, wait_data, actual_wait_data, calls_data, new_tickets_data, extra_fields
FROM legacy_lines
WHERE obs_date NOT IN (SELECT obs_date FROM listed_days)
