SELECT store_id, obs_date, count(*) AS n_readings, min(minutes) AS first_minute, max(minutes) AS last_minute,
    avg(wait_data) AS mean_wait, max(wait_data) AS max_wait,
    first(minutes ORDER BY wait_data DESC, minutes) FILTER (wait_data IS NOT NULL) AS peak_minute,
    avg(actual_wait_data) AS mean_actual_wait, sum(calls_data) AS total_calls, sum(new_tickets_data) AS total_tickets
FROM clean_readings
GROUP BY ALL
