WITH listed AS (
    SELECT store_id FROM latest_snapshot WHERE store_id IS NOT NULL
    UNION
    SELECT store_id FROM stores WHERE NOT EXISTS (SELECT 1 FROM latest_snapshot)
), old_rows AS (
    SELECT store_id, obs_time FROM observations WHERE obs_date = DATE '2024-03-15'
), actions AS (
    SELECT store_id, arrival,
        CASE WHEN store_id IN (SELECT store_id FROM old_rows) THEN 'saved'
            WHEN coalesce(state, 'empty') = 'empty' THEN 'empty'
            WHEN state <> 'ok' THEN 'rejected'
            ELSE 'ingested' END AS action
    FROM listed
    LEFT JOIN (SELECT * FROM answers WHERE chunk_start = DATE '2024-03-15' AND chunk_end = chunk_start) USING (store_id)
), new_rows AS (
    SELECT store_id, obs_time
    FROM dated_readings
    WHERE obs_date = DATE '2024-03-15' AND arrival IN (SELECT arrival FROM actions WHERE action = 'ingested')
), counts AS (
    SELECT store_id,
        CASE WHEN EXISTS (SELECT 1 FROM old_rows) AND EXISTS (SELECT 1 FROM new_rows)
            THEN count(DISTINCT (store_id, obs_time)) ELSE count(*) END AS n
    FROM (SELECT * FROM old_rows UNION ALL SELECT * FROM new_rows)
    GROUP BY store_id
)
SELECT store_id, store_id NOT IN (SELECT store_id FROM stores) AS is_new, action, coalesce(n, 0) AS n_rows,
    n_times::BIGINT AS source_rows, coalesce(n, 0) = n_times AS complete
FROM actions
LEFT JOIN counts USING (store_id)
LEFT JOIN (SELECT * FROM audit_answers WHERE obs_date = DATE '2024-03-15' AND state = 'ok') USING (store_id)
