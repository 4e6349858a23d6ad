SELECT store_id, least(o.earliest_date, candidate) AS earliest_date,
    CASE WHEN o.earliest_date IS NULL THEN 'added' WHEN candidate < o.earliest_date THEN 'lowered' ELSE 'kept' END AS change
FROM open_dates o
FULL JOIN (SELECT store_id, min(obs_date) AS candidate FROM observations GROUP BY ALL) USING (store_id)
