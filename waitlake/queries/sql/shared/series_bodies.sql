-- The responses of both tables. doc is null for a failed one.
SELECT is_audit, arrival,
    CASE WHEN status < 400 AND json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
FROM (
    SELECT false AS is_audit, arrival, status, body FROM payloads
    UNION ALL
    SELECT true, arrival, status, body FROM audit_payloads)
