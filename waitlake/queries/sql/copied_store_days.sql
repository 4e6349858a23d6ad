SELECT store_id, obs_date, min(obs_date) OVER (PARTITION BY store_id, series) AS copy_of, len(series) AS n_rows
FROM (
    SELECT store_id, obs_date,
        list((obs_time, wait_data, actual_wait_data, calls_data, new_tickets_data) ORDER BY row_no) AS series
    FROM stored_rows
    GROUP BY ALL)
QUALIFY copy_of < obs_date
