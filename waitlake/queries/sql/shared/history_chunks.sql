-- The history in chunks of seven days, numbered from 1 for the newest.
SELECT min(obs_date) AS chunk_start, max(obs_date) AS chunk_end,
    row_number() OVER (ORDER BY min(obs_date) DESC) AS chunk_no
FROM history_days
GROUP BY (obs_date - DATE '2024-01-29') // 7
