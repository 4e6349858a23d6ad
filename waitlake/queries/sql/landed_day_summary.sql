SELECT obs_date, count(DISTINCT store_id) AS n_stores, count(DISTINCT (store_id, obs_time)) AS n_rows,
    count(*) AS incoming_rows
FROM known_readings
GROUP BY ALL
