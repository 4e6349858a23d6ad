SELECT store_id, store_name, region, address, CASE WHEN n_new > n_old THEN 'added' ELSE 'removed' END AS change,
    n_old, n_new, max(n_old) OVER same_id > 0 AND max(n_new) OVER same_id > 0 AS id_on_both_sides
FROM (
    SELECT store_id, store_name, region, address, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
    FROM (SELECT *, false AS is_new FROM store_list UNION ALL SELECT *, true FROM latest_snapshot)
    GROUP BY ALL)
WHERE EXISTS (SELECT 1 FROM latest_snapshot)
WINDOW same_id AS (PARTITION BY store_id)
QUALIFY n_old <> n_new
