SELECT is_audit, arrival,
    CASE WHEN doc IS NULL THEN 'failed'
        WHEN kind = 'NULL' OR (kind = 'ARRAY' AND length = 0) THEN 'empty'
        WHEN kind <> 'ARRAY' OR len(list_filter(
            [doc -> 'wait_data', doc -> 'actual_wait_data', doc -> 'calls_data', doc -> 'new_tickets_data'],
            lambda metric: json_array_length(metric) >= length
        )) < len(list_intersect(json_keys(doc), ['wait_data', 'actual_wait_data', 'calls_data', 'new_tickets_data']))
            THEN 'ragged'
        WHEN is_bad THEN 'bad_value'
        ELSE 'ok' END AS state,
    CASE WHEN kind = 'ARRAY' THEN length WHEN kind = 'NULL' AND doc IS NOT NULL THEN 0 END::INT AS n_times
FROM (
    SELECT *, coalesce(json_type(doc, '$.times'), 'NULL') AS kind, json_array_length(doc, '$.times') AS length
    FROM series_bodies)
LEFT JOIN (
    SELECT DISTINCT is_audit, arrival, true AS is_bad
    FROM series_cells
    WHERE column_no > 1 AND text IS NOT NULL
        AND (number IS NULL OR (column_no <= 3 AND (number <> floor(number) OR try_cast(text AS BIGINT) IS NULL)))
) USING (is_audit, arrival)
