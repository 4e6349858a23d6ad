SELECT obs_time, minutes,
    CASE WHEN minutes BETWEEN 0 AND 1439 THEN printf('%02d:%02d', minutes // 60, minutes % 60) END AS canonical,
    count(*) AS n_rows, count(DISTINCT store_id) AS n_stores
FROM stored_rows
GROUP BY ALL
