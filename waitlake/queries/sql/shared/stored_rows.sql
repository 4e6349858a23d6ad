-- The stored rows with NaN as null, their clock minutes, and their place in the store-day.
SELECT * REPLACE (
        CASE WHEN NOT isnan(calls_data) THEN calls_data END AS calls_data,
        CASE WHEN NOT isnan(new_tickets_data) THEN new_tickets_data END AS new_tickets_data),
    CASE WHEN regexp_full_match(obs_time, ' *[+-]?[0-9]{1,6} *: *[+-]?[0-9]{1,6} *')
        THEN trim(split_part(obs_time, ':', 1))::INT * 60 + trim(split_part(obs_time, ':', 2))::INT
        ELSE -1 END AS minutes,
    (row_number() OVER (PARTITION BY store_id, obs_date ORDER BY row_no) - 1)::INT AS seq
FROM observations
