SELECT m.store_id, m.obs_date, count(r.arrival) AS n_responses,
    CASE WHEN count(r.arrival) = 0 THEN 'never_requested'
        WHEN count(d.arrival) > 0 THEN 'not_ingested'
        WHEN bool_or(state IN ('ok', 'empty')) THEN 'no_data'
        WHEN bool_or(state IN ('ragged', 'bad_value')) THEN 'rejected'
        ELSE 'failed' END AS cause
FROM (
    SELECT store_id, obs_date FROM known_stores CROSS JOIN history_days
    EXCEPT
    SELECT store_id, obs_date FROM observations) m
LEFT JOIN responses r ON r.store_id = m.store_id AND m.obs_date BETWEEN chunk_start AND chunk_end
LEFT JOIN (SELECT DISTINCT arrival, obs_date FROM dated_readings) d ON d.arrival = r.arrival AND d.obs_date = m.obs_date
GROUP BY m.store_id, m.obs_date
