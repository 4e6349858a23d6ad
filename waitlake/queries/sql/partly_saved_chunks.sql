SELECT s.store_id, chunk_start, chunk_end, count(*)::INT AS n_missing,
    min(d.obs_date) AS first_missing, max(d.obs_date) AS last_missing
FROM store_days s
JOIN history_chunks ON chunk_start = s.obs_date
JOIN history_days d ON d.obs_date BETWEEN chunk_start AND chunk_end
WHERE s.store_id IN (SELECT store_id FROM stores)
    AND NOT EXISTS (SELECT 1 FROM store_days o WHERE o.store_id = s.store_id AND o.obs_date = d.obs_date)
GROUP BY ALL
