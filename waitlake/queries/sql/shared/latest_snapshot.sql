SELECT store_id, nullif(store_name, '') AS store_name, nullif(region, '') AS region, nullif(address, '') AS address
FROM snapshots
WHERE refresh_id = (SELECT max(refresh_id) FROM region_payloads)
