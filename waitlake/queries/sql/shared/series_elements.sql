-- One row per element of times, with each metric's element as text.
SELECT is_audit, arrival, (place - 1)::INT AS pos, obs_time, wait_text, actual_text, calls_text, tickets_text
FROM (
    SELECT is_audit, arrival,
        unnest(generate_series(1, json_array_length(doc, '$.times')::BIGINT)) AS place,
        unnest(json_extract_string(doc, '$.times[*]')) AS obs_time,
        unnest(json_extract_string(doc, '$.wait_data[*]')) AS wait_text,
        unnest(json_extract_string(doc, '$.actual_wait_data[*]')) AS actual_text,
        unnest(json_extract_string(doc, '$.calls_data[*]')) AS calls_text,
        unnest(json_extract_string(doc, '$.new_tickets_data[*]')) AS tickets_text
    FROM series_bodies)
WHERE place IS NOT NULL
