SELECT obs_date,
    CASE WHEN modified_at IS NOT NULL AND count(store_id) > 0 THEN 'stored'
        WHEN modified_at IS NOT NULL THEN 'damaged'
        WHEN count(store_id) > 0 THEN 'unlisted'
        ELSE 'absent' END AS state,
    modified_at, count(DISTINCT store_id) AS n_stores, count(store_id) AS n_rows
FROM (
    SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM (SELECT obs_date FROM listed_days UNION SELECT obs_date FROM observations))
LEFT JOIN listed_days USING (obs_date)
LEFT JOIN observations USING (obs_date)
GROUP BY obs_date, modified_at
