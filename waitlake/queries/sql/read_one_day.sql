SELECT obs_date, region, store_id, store_name, seq, obs_time, wait_data, actual_wait_data, calls_data, new_tickets_data
FROM stored_rows
WHERE obs_date = DATE '2024-02-29'
