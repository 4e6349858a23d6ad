SELECT region, obs_date, count(*) AS n_expected, count(stored_rows) AS n_reported,
    count(stored_rows) / count(*) AS coverage
FROM known_stores
CROSS JOIN history_days
LEFT JOIN open_dates USING (store_id)
LEFT JOIN store_days USING (store_id, obs_date)
WHERE earliest_date IS NULL OR earliest_date <= obs_date
GROUP BY ALL
