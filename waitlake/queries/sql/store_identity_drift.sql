SELECT *,
    CASE WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unlisted'
        WHEN EXISTS (
            SELECT 1 FROM stores s
            WHERE s.store_id = o.store_id AND s.store_name IS NOT DISTINCT FROM o.store_name
                AND s.region IS NOT DISTINCT FROM o.region) THEN 'current'
        ELSE 'outdated' END AS standing
FROM (
    SELECT store_id, store_name, region, min(obs_date) AS first_day, max(obs_date) AS last_day,
        count(DISTINCT obs_date) AS n_days, count(*) AS n_rows
    FROM observations
    GROUP BY ALL) o
