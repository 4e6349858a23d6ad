SELECT date_trunc('month', earliest_date)::DATE AS cohort_month, ((obs_date - earliest_date) // 7)::INT AS week_no,
    count(DISTINCT store_id) AS n_stores, count(*) AS n_readings, avg(wait_data) AS mean_wait
FROM clean_waits
JOIN open_dates USING (store_id)
WHERE obs_date >= earliest_date AND earliest_date > (SELECT min(earliest_date) FROM open_dates)
GROUP BY ALL
