WITH days AS (
    SELECT store_id, obs_date, sum(wait_data) AS total, count(*) AS n, avg(wait_data) AS mean_wait
    FROM clean_waits
    GROUP BY ALL
)
SELECT d.store_id, d.obs_date, d.mean_wait, sum(w.total) / sum(w.n) AS mean_wait_7d, count(*)::INT AS n_days_7d,
    d.mean_wait / nullif(b.mean_wait, 0) AS week_ratio
FROM days d
JOIN days w ON w.store_id = d.store_id AND w.obs_date BETWEEN d.obs_date - 6 AND d.obs_date
LEFT JOIN days b ON b.store_id = d.store_id AND b.obs_date = d.obs_date - 7
GROUP BY ALL
