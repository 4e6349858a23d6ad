SELECT day::DATE AS obs_date
FROM generate_series(DATE '2024-01-29', DATE '2024-03-15', INTERVAL 1 DAY) AS calendar(day)
