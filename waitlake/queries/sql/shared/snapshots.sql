SELECT arrival, (place - 1)::INT AS pos, refresh_id, requested_region, try_cast(record ->> 'id' AS BIGINT) AS store_id,
    record ->> 'name' AS store_name, record ->> 'region' AS region, record ->> 'address' AS address
FROM (
    SELECT arrival, refresh_id, requested_region, unnest(json_extract(doc, '$.stores[*]')) AS record,
        generate_subscripts(json_extract(doc, '$.stores[*]'), 1) AS place
    FROM store_bodies
    JOIN refresh_regions USING (refresh_id)
    WHERE list_contains(regions, requested_region))
