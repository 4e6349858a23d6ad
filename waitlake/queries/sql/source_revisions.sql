SELECT store_id, obs_date, obs_time, arrival, metric,
    lag(arrival) OVER history AS previous_arrival, lag(new_value) OVER history AS old_value, new_value
FROM (
    SELECT *, unnest(['wait_data', 'actual_wait_data', 'calls_data', 'new_tickets_data']) AS metric,
        unnest([wait_data::DOUBLE, actual_wait_data::DOUBLE, calls_data, new_tickets_data]) AS new_value
    FROM (SELECT * FROM dated_readings QUALIFY pos = max(pos) OVER (PARTITION BY arrival, obs_date, obs_time)))
WINDOW history AS (PARTITION BY store_id, obs_date, obs_time, metric ORDER BY arrival)
QUALIFY previous_arrival IS NOT NULL AND old_value IS DISTINCT FROM new_value
