SELECT arrival, pos, store_id, obs_date, obs_time, minutes, obs_date < chunk_start AS before_range,
    wait_data, actual_wait_data, calls_data, new_tickets_data
FROM dated_readings
