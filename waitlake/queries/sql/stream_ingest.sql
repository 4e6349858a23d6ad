SELECT DISTINCT ON (obs_date, store_id, obs_time) obs_date, region, store_id, store_name, obs_time,
    wait_data, actual_wait_data, calls_data, new_tickets_data, arrival, pos
FROM known_readings
ORDER BY arrival DESC, pos DESC
