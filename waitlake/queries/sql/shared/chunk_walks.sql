-- Each store's chunks, walked one after the other from the newest, once for each manner of backfill.
WITH RECURSIVE facts AS (
    SELECT store_id, chunk_no, chunk_start, chunk_end, state, n_times, oldest,
        EXISTS (SELECT 1 FROM store_days d WHERE d.store_id = k.store_id AND d.obs_date = c.chunk_start) AS has_start,
        (SELECT count(*) FROM store_days d WHERE d.store_id = k.store_id
            AND d.obs_date BETWEEN c.chunk_start AND c.chunk_end) > c.chunk_end - c.chunk_start AS has_all_days
    FROM known_stores k
    CROSS JOIN history_chunks c
    LEFT JOIN answers USING (store_id, chunk_start, chunk_end)
    LEFT JOIN (SELECT arrival, min(obs_date) AS oldest FROM dated_readings GROUP BY ALL) USING (arrival)
), walk(manner, store_id, chunk_no, outcome, oldest_date, open_date) AS (
    SELECT unnest(['full', 'fastscan', 'cautious']), store_id, 0::BIGINT, 'start', NULL::DATE, earliest_date
    FROM known_stores
    LEFT JOIN open_dates USING (store_id)
    UNION ALL
    SELECT manner, store_id, chunk_no, step,
        CASE step WHEN 'saved' THEN chunk_start WHEN 'ingested' THEN oldest END,
        least(open_date, CASE WHEN step = 'ingested' AND oldest > chunk_start THEN oldest
            WHEN step = 'empty' THEN oldest_date END)
    FROM (
        SELECT facts.*, manner, oldest_date, open_date,
            CASE WHEN outcome NOT IN ('start', 'saved', 'ingested') THEN 'unvisited'
                WHEN has_all_days OR (has_start AND manner <> 'cautious') THEN 'saved'
                WHEN manner = 'fastscan' AND chunk_end < open_date THEN 'pruned'
                WHEN manner = 'cautious' AND state IS NULL THEN 'failed'
                WHEN coalesce(state, 'empty') = 'empty' THEN 'empty'
                WHEN state <> 'ok' THEN 'rejected'
                ELSE 'ingested' END AS step
        FROM walk
        JOIN facts ON facts.store_id = walk.store_id AND facts.chunk_no = walk.chunk_no + 1)
)
SELECT manner, store_id, chunk_start, chunk_end, outcome, oldest_date,
    CASE WHEN outcome = 'ingested' THEN n_times ELSE 0 END::BIGINT AS n_readings, open_date
FROM walk
JOIN facts USING (store_id, chunk_no)
