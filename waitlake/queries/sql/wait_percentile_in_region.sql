SELECT store_id, obs_date, minutes AS minute_of_day, region, wait_data,
    cume_dist() OVER (PARTITION BY region, hour_of_day ORDER BY wait_data) AS percentile
FROM clean_waits
