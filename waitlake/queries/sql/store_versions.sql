WITH steps AS (
    SELECT refresh_id, fetched_at, row_number() OVER (ORDER BY refresh_id) AS step
    FROM region_payloads
    WHERE refresh_id IN (SELECT refresh_id FROM snapshots)
), listings AS (
    SELECT DISTINCT ON (store_id, step) store_id, step, store_name, region, address
    FROM snapshots
    JOIN steps USING (refresh_id)
    WHERE store_id IS NOT NULL
    ORDER BY store_name NULLS LAST, region NULLS LAST, address NULLS LAST
), runs AS (
    SELECT store_id, store_name, region, address, min(step) AS first_step, max(step) AS last_step
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY store_id, store_name, region, address ORDER BY step) AS run
        FROM listings)
    GROUP BY store_id, store_name, region, address, run
)
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY first_step)::INT AS version_no,
    store_name, region, address, opening.fetched_at AS valid_from, closing.fetched_at AS valid_to
FROM runs
JOIN steps opening ON opening.step = first_step
LEFT JOIN steps closing ON closing.step = last_step + 1
