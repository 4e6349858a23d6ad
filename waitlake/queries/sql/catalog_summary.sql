WITH failures AS (
    SELECT DISTINCT refresh_id, requested_region
    FROM (SELECT refresh_id, unnest(regions) AS requested_region FROM refresh_regions)
    LEFT JOIN store_bodies USING (refresh_id, requested_region)
    WHERE doc IS NULL
)
SELECT refresh_id, len(regions) AS n_regions,
    CASE WHEN len(regions) > 0 THEN array_to_string(regions, ', ') END AS region_list,
    (SELECT count(*) FROM failures f WHERE f.refresh_id = r.refresh_id) AS n_failed_regions,
    (SELECT count(*) FROM snapshots s WHERE s.refresh_id = r.refresh_id) AS n_records,
    (SELECT count(DISTINCT store_id) FROM snapshots s WHERE s.refresh_id = r.refresh_id) AS n_stores
FROM refresh_regions r
