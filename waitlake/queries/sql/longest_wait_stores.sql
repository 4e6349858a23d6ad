SELECT region, obs_date,
    row_number() OVER (PARTITION BY region, obs_date ORDER BY mean_wait DESC, store_id)::INT AS wait_rank,
    store_id, store_name, mean_wait, count(*) OVER (PARTITION BY region, obs_date) AS n_ranked
FROM (SELECT store_id, obs_date, sum(wait_data)::DOUBLE / count(*) AS mean_wait FROM clean_waits GROUP BY ALL)
JOIN known_stores USING (store_id)
QUALIFY wait_rank <= 3
