SELECT store_id, obs_date, count(*) AS stored_rows
FROM observations
GROUP BY ALL
