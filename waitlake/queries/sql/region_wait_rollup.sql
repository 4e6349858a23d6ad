SELECT ['region_day', 'region', 'day', 'all'][grouping(region, obs_date) + 1] AS grain, region, obs_date,
    count(DISTINCT store_id) AS n_stores, count(*) AS n_readings, avg(wait_data) AS mean_wait,
    quantile_cont(wait_data, 0.5) AS median_wait, max(wait_data) AS max_wait
FROM clean_waits
GROUP BY CUBE (region, obs_date)
HAVING count(*) > 0
