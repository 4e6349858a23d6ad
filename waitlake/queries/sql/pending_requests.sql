SELECT store_id, obs_date, row_number() OVER (PARTITION BY store_id ORDER BY obs_date DESC)::INT AS request_rank
FROM known_stores
CROSS JOIN history_days
LEFT JOIN open_dates USING (store_id)
ANTI JOIN store_days USING (store_id, obs_date)
WHERE earliest_date IS NULL OR obs_date >= earliest_date
