WITH RECURSIVE listings AS (
    SELECT DISTINCT store_id, store_name, region, address FROM snapshots WHERE store_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.store_id AS one, b.store_id AS other
    FROM listings a
    JOIN listings b ON a.region = b.region AND a.region <> ''
        AND (a.store_name = nullif(b.store_name, '') OR a.address = nullif(b.address, ''))
), reachable(store_id, other) AS (
    SELECT store_id, store_id FROM listings
    UNION
    SELECT store_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT store_id, min(other) AS lineage_id, count(*) AS n_ids FROM reachable GROUP BY ALL
