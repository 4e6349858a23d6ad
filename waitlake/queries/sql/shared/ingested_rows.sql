-- The days that receive readings, after all of them were merged in.
SELECT *
FROM (
    SELECT *, true AS is_new FROM known_readings
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM stored_rows WHERE obs_date IN (SELECT obs_date FROM known_readings))
QUALIFY row_number() OVER (
    PARTITION BY obs_date, store_id, obs_time ORDER BY is_new DESC, row_no DESC, arrival DESC, pos DESC) = 1
