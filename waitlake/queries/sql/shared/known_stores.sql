-- One row per store id, under its first name and region.
SELECT store_id, store_name, region
FROM stores
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY store_name NULLS LAST, region NULLS LAST) = 1
