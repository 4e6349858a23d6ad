SELECT store_id, isodow(obs_date)::INT AS weekday, hour_of_day, count(*) AS n_readings, avg(wait_data) AS mean_wait,
    quantile_cont(wait_data, 0.5) AS median_wait, quantile_cont(wait_data, 0.9) AS p90_wait
FROM clean_waits
GROUP BY ALL
