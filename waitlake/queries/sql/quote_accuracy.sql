SELECT store_id,
    CASE WHEN wait_data <= 0 THEN 'none' WHEN wait_data < 30 THEN 'short' WHEN wait_data < 60 THEN 'medium'
        ELSE 'long' END AS band,
    count(*) AS n_readings, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
    sqrt(avg(miss * miss)) AS rms_error, avg((miss > 0)::INT) AS share_longer
FROM (SELECT *, actual_wait_data::DOUBLE - wait_data AS miss FROM clean_waits WHERE actual_wait_data IS NOT NULL)
GROUP BY ALL
