SELECT store_id, chunk_start, chunk_end,
    row_number() OVER (PARTITION BY store_id ORDER BY chunk_no)::INT AS request_rank
FROM known_stores
CROSS JOIN history_chunks
LEFT JOIN open_dates USING (store_id)
ANTI JOIN (SELECT store_id, obs_date AS chunk_start FROM observations) USING (store_id, chunk_start)
WHERE earliest_date IS NULL OR chunk_end >= earliest_date
