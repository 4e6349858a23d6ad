SELECT obs_date, count(*) AS n_rows, count(*) - count(DISTINCT (store_id, obs_time)) AS n_repeats,
    count(*) - count(valid) AS n_bad_clock, count(*) FILTER (valid < previous) AS n_backward,
    count(*) - count(wait_data) AS null_wait, count(*) - count(actual_wait_data) AS null_actual_wait,
    count(*) - count(calls_data) AS null_calls, count(*) - count(new_tickets_data) AS null_new_tickets,
    count(*) FILTER (least(wait_data, actual_wait_data, calls_data, new_tickets_data) < 0) AS n_negative
FROM (
    SELECT *, CASE WHEN minutes BETWEEN 0 AND 1439 THEN minutes END AS valid,
        lag(valid IGNORE NULLS) OVER (PARTITION BY store_id, obs_date ORDER BY row_no) AS previous
    FROM stored_rows)
GROUP BY ALL
