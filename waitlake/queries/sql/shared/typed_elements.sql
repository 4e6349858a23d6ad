-- The readings of the ok responses of both tables.
SELECT is_audit, arrival, pos, obs_time,
    try_cast(wait_text AS BIGINT) AS wait_data,
    try_cast(actual_text AS BIGINT) AS actual_wait_data,
    nullif(try_cast(calls_text AS DOUBLE), 'NaN'::DOUBLE) AS calls_data,
    nullif(try_cast(tickets_text AS DOUBLE), 'NaN'::DOUBLE) AS new_tickets_data
FROM series_elements
JOIN series_states USING (is_audit, arrival)
WHERE state = 'ok'
