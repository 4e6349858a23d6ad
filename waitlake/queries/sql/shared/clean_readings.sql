-- The last stored row of each store, day and valid minute.
SELECT store_id, obs_date, region, minutes, minutes // 60 AS hour_of_day, wait_data, actual_wait_data,
    CASE WHEN isfinite(calls_data) THEN calls_data END AS calls_data,
    CASE WHEN isfinite(new_tickets_data) THEN new_tickets_data END AS new_tickets_data
FROM stored_rows
WHERE minutes BETWEEN 0 AND 1439
QUALIFY row_no = max(row_no) OVER (PARTITION BY store_id, obs_date, minutes)
