-- One row per element and column: its text, with the spellings of null as null, and its number if it is one.
SELECT is_audit, arrival, pos, obs_time, column_no, text,
    CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN text::DOUBLE END AS number
FROM (
    SELECT *, CASE WHEN lower(raw) <> 'nan' AND raw <> '<NA>' THEN raw END AS text
    FROM (
        SELECT is_audit, arrival, pos, obs_time, unnest([1, 2, 3, 4, 5]) AS column_no,
            unnest([obs_time, wait_text, actual_text, calls_text, tickets_text]) AS raw
        FROM series_elements))
