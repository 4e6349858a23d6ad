WITH contents AS (
    SELECT refresh_id, list_sort(list({
        id: store_id, name: nullif(store_name, ''), region: nullif(region, ''), address: nullif(address, '')})) AS records
    FROM snapshots
    GROUP BY ALL
), decisions AS (
    SELECT refresh_id, len(records) AS n_rows,
        CASE WHEN len(regions) = 0 THEN 'aborted'
            WHEN records IS NULL THEN 'no_stores'
            WHEN records IS NOT DISTINCT FROM previous THEN 'unchanged'
            ELSE 'replaced' END AS outcome
    FROM refresh_regions
    LEFT JOIN (SELECT *, lag(records) OVER (ORDER BY refresh_id) AS previous FROM contents) USING (refresh_id)
)
SELECT d.refresh_id, d.outcome, r.refresh_id AS list_from, coalesce(r.n_rows, 0) AS list_rows
FROM decisions d
ASOF LEFT JOIN (SELECT * FROM decisions WHERE outcome = 'replaced') r ON d.refresh_id >= r.refresh_id
