SELECT store_id, obs_date, minutes AS minute_of_day,
    round(list_reduce(changes, lambda waiting, change: greatest(waiting + change, 0), 0::DOUBLE), 6) AS backlog
FROM (
    SELECT *, list(coalesce(new_tickets_data, 0) - coalesce(calls_data, 0))
        OVER (PARTITION BY store_id, obs_date ORDER BY minutes) AS changes
    FROM clean_readings)
