WITH fresh AS (
    SELECT *, true AS is_new
    FROM known_readings
    WHERE chunk_start = DATE '2024-03-15' AND chunk_end = chunk_start AND arrival IN (SELECT arrival FROM answers)
        AND store_id NOT IN (SELECT store_id FROM observations WHERE obs_date = DATE '2024-03-15')
), merged AS (
    SELECT *
    FROM (
        SELECT * FROM fresh
        UNION ALL BY NAME
        SELECT *, false AS is_new FROM stored_rows WHERE obs_date IN (SELECT obs_date FROM fresh))
    QUALIFY bool_and(is_new) OVER (PARTITION BY obs_date)
        OR row_number() OVER (PARTITION BY obs_date, store_id, obs_time ORDER BY is_new DESC, row_no DESC, pos DESC) = 1
)
SELECT obs_date, region, store_id, store_name,
    (row_number() OVER (PARTITION BY obs_date, store_id ORDER BY is_new, row_no, pos) - 1)::INT AS seq,
    obs_time, wait_data, actual_wait_data, calls_data, new_tickets_data
FROM merged
