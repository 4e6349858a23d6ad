SELECT *
FROM responses
WHERE state <> 'failed'
QUALIFY arrival = max(arrival) OVER (PARTITION BY store_id, chunk_start, chunk_end)
