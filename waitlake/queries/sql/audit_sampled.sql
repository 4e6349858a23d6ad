WITH drawn AS (
    SELECT *
    FROM (SELECT DISTINCT obs_date, store_id, store_name, region FROM observations)
    QUALIFY row_number() OVER (PARTITION BY obs_date ORDER BY
        md5(concat('2|', obs_date, '|', store_id, '|', store_name, '|', region)),
        store_name NULLS FIRST, region NULLS FIRST) <= 10
)
SELECT obs_date, store_id, store_name, region, stored_rows, coalesce(verdict, 'skipped') AS verdict
FROM (SELECT obs_date FROM listed_days ORDER BY md5('2|' || obs_date) LIMIT 5)
LEFT JOIN drawn USING (obs_date)
LEFT JOIN audit_verdicts USING (obs_date, store_id)
