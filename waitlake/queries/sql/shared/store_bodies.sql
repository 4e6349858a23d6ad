SELECT arrival, refresh_id, requested_region,
    CASE WHEN status < 400 AND json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
FROM store_payloads
