SELECT store_id, earliest_date, min(obs_date) AS first_stored, count(*) FILTER (obs_date < earliest_date) AS days_before,
    CASE WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unlisted'
        WHEN earliest_date IS NULL THEN 'no_date'
        WHEN first_stored IS NULL THEN 'no_rows'
        WHEN days_before > 0 THEN 'rows_before_date'
        ELSE 'ok' END AS finding
FROM (SELECT store_id FROM stores UNION SELECT store_id FROM open_dates UNION SELECT store_id FROM observations)
LEFT JOIN open_dates USING (store_id)
LEFT JOIN store_days USING (store_id)
GROUP BY store_id, earliest_date
