SELECT arrival, store_id,
    CASE WHEN n_live > 0 THEN 'live' WHEN arrival = answer THEN 'answer' WHEN answer IS NULL THEN 'unanswered'
        ELSE 'archived' END AS standing,
    coalesce(n_live, 0) AS n_live
FROM responses
LEFT JOIN (SELECT store_id, chunk_start, chunk_end, arrival AS answer FROM answers)
    USING (store_id, chunk_start, chunk_end)
LEFT JOIN (
    SELECT arrival, count(*) AS n_live
    FROM (
        SELECT arrival
        FROM dated_readings
        QUALIFY row_number() OVER (PARTITION BY store_id, obs_date, obs_time ORDER BY arrival DESC, pos DESC) = 1)
    GROUP BY ALL) USING (arrival)
