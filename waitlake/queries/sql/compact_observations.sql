SELECT obs_date, region, store_id, store_name,
    (row_number() OVER (PARTITION BY obs_date, store_id ORDER BY row_no) - 1)::INT AS seq,
    obs_time, wait_data, actual_wait_data, calls_data, new_tickets_data
FROM stored_rows
WHERE row_no IN (SELECT max(row_no) FROM observations GROUP BY obs_date, store_id, obs_time)
