WITH RECURSIVE observed AS (
    SELECT store_id, obs_date, avg(wait_data) AS observed_wait FROM clean_waits WHERE wait_data >= 0 GROUP BY ALL
), fit(iteration, store_id, obs_date, observed_wait, level, factor) AS (
    SELECT 0, *, 0::DOUBLE, 1::DOUBLE FROM observed
    UNION ALL
    SELECT *, coalesce(sum(observed_wait) OVER same_day / nullif(sum(level) OVER same_day, 0), 0)
    FROM (
        SELECT iteration + 1, store_id, obs_date, observed_wait,
            coalesce(sum(observed_wait) OVER same_store / nullif(sum(factor) OVER same_store, 0), 0) AS level
        FROM fit
        WHERE iteration < 10
        WINDOW same_store AS (PARTITION BY store_id))
    WINDOW same_day AS (PARTITION BY obs_date)
)
SELECT store_id, obs_date, observed_wait, level * factor AS expected_wait
FROM (SELECT store_id, max(level) AS level FROM fit WHERE iteration = 10 GROUP BY ALL)
CROSS JOIN (SELECT obs_date, max(factor) AS factor FROM fit WHERE iteration = 10 GROUP BY ALL)
LEFT JOIN observed USING (store_id, obs_date)
