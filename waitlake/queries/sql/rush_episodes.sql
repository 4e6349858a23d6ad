SELECT store_id, obs_date, min(minutes) AS start_minute, max(minutes) AS end_minute, count(*) AS n_readings,
    max(wait_data) AS peak_wait, first(minutes ORDER BY wait_data DESC, minutes) AS peak_minute
FROM (
    SELECT *, count(*) FILTER (wait_data < 60 OR pause > 60) OVER (PARTITION BY store_id, obs_date ORDER BY minutes) AS run
    FROM (
        SELECT *, minutes - lag(minutes) OVER (PARTITION BY store_id, obs_date ORDER BY minutes) AS pause
        FROM clean_waits))
WHERE wait_data >= 60
GROUP BY store_id, obs_date, run
