SELECT DISTINCT ON (store_id) store_id, obs_date, minutes AS minute_of_day, arrival,
    wait_data, actual_wait_data, calls_data, new_tickets_data
FROM dated_readings
WHERE minutes BETWEEN 0 AND 1439 AND wait_data IS NOT NULL
ORDER BY obs_date DESC, minutes DESC, arrival DESC, pos DESC
