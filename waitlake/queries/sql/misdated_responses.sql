SELECT arrival, r.store_id, CASE WHEN min(r.obs_date) < chunk_start THEN 'spill' ELSE 'short' END AS kind,
    min(r.obs_date) AS oldest_date, (chunk_end - chunk_start + 1)::INT AS days_requested,
    (chunk_end - min(r.obs_date) + 1)::INT AS days_found,
    count(*) FILTER (r.obs_date < chunk_start) AS n_spilled,
    count(k.store_id) FILTER (r.obs_date < chunk_start) AS n_collisions
FROM dated_readings r
LEFT JOIN (SELECT DISTINCT store_id, obs_date, obs_time FROM observations) k
    ON k.store_id = r.store_id AND k.obs_date = r.obs_date AND k.obs_time IS NOT DISTINCT FROM r.obs_time
GROUP BY arrival, r.store_id, chunk_start, chunk_end
HAVING min(r.obs_date) <> chunk_start
