SELECT store_id, obs_date, min(minutes) AS start_minute, max(minutes) AS end_minute, count(*) AS n_readings, wait_data
FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, obs_date ORDER BY minutes) - row_number() OVER (
        PARTITION BY store_id, obs_date, wait_data, actual_wait_data, calls_data, new_tickets_data ORDER BY minutes) AS run
    FROM clean_readings)
WHERE wait_data > 0
GROUP BY store_id, obs_date, wait_data, actual_wait_data, calls_data, new_tickets_data, run
HAVING count(*) >= 4
