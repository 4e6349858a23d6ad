SELECT refresh_id, fetched_at,
    coalesce(list_filter(
        CASE WHEN status < 400 AND json_valid(body) THEN json_extract_string(body, '$.regions[*]') END,
        lambda region: region IS NOT NULL), []) AS regions
FROM region_payloads
