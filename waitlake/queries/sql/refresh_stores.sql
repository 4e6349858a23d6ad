WITH decision AS (
    SELECT CASE
        WHEN coalesce((SELECT len(regions) FROM refresh_regions ORDER BY refresh_id DESC LIMIT 1), 0) = 0 THEN 'aborted'
        WHEN NOT EXISTS (SELECT 1 FROM latest_snapshot) THEN 'no_stores'
        WHEN NOT EXISTS (SELECT * FROM latest_snapshot EXCEPT ALL SELECT * FROM store_list)
            AND NOT EXISTS (SELECT * FROM store_list EXCEPT ALL SELECT * FROM latest_snapshot) THEN 'unchanged'
        ELSE 'replaced' END AS outcome
)
SELECT * FROM latest_snapshot JOIN decision ON outcome = 'replaced'
UNION ALL
SELECT * FROM store_list JOIN decision ON outcome <> 'replaced'
