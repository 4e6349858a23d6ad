SELECT obs_date, region, store_id, store_name,
    (row_number() OVER (PARTITION BY obs_date, store_id ORDER BY is_new, row_no, arrival, pos) - 1)::INT AS seq,
    obs_time, wait_data, actual_wait_data, calls_data, new_tickets_data
FROM ingested_rows
