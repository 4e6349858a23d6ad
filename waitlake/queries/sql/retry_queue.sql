SELECT store_id, chunk_start, chunk_end, coalesce(a.state, 'failed') AS reason, count(*) AS n_attempts,
    min(p.fetched_at) AS first_fetched_at, max(p.fetched_at) AS last_fetched_at,
    last(p.status ORDER BY p.arrival) AS last_status
FROM payloads p
LEFT JOIN answers a USING (store_id, chunk_start, chunk_end)
WHERE coalesce(a.state, 'failed') NOT IN ('ok', 'empty')
GROUP BY ALL
