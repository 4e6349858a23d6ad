WITH n AS (
    SELECT DISTINCT ON (obs_date, store_id, obs_time) * FROM known_readings ORDER BY arrival DESC, pos DESC
), o AS (
    SELECT DISTINCT ON (obs_date, store_id, obs_time) * FROM stored_rows ORDER BY row_no DESC
)
SELECT n.obs_date, n.store_id, n.obs_time, CASE WHEN o.row_no IS NULL THEN 'insert' ELSE 'update' END AS change,
    n.arrival, n.wait_data, n.actual_wait_data, n.calls_data, n.new_tickets_data,
    o.wait_data AS old_wait_data, o.actual_wait_data AS old_actual_wait_data,
    o.calls_data AS old_calls_data, o.new_tickets_data AS old_new_tickets_data
FROM n
LEFT JOIN o ON o.obs_date = n.obs_date AND o.store_id = n.store_id AND o.obs_time IS NOT DISTINCT FROM n.obs_time
WHERE o.row_no IS NULL OR (n.wait_data, n.actual_wait_data, n.calls_data, n.new_tickets_data)
    IS DISTINCT FROM (o.wait_data, o.actual_wait_data, o.calls_data, o.new_tickets_data)
