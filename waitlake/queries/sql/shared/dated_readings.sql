SELECT * EXCLUDE (next_minutes),
    chunk_end - (count(*) FILTER (minutes > next_minutes AND next_minutes <> -1)
        OVER (PARTITION BY arrival ORDER BY pos DESC))::INT AS obs_date
FROM (
    SELECT *, lead(minutes) OVER (PARTITION BY arrival ORDER BY pos) AS next_minutes
    FROM (
        SELECT typed_elements.* EXCLUDE (is_audit), store_id, chunk_start, chunk_end,
            CASE WHEN regexp_full_match(obs_time, ' *[+-]?[0-9]{1,6} *: *[+-]?[0-9]{1,6} *')
                THEN trim(split_part(obs_time, ':', 1))::INT * 60 + trim(split_part(obs_time, ':', 2))::INT
                ELSE -1 END AS minutes
        FROM typed_elements
        JOIN payloads USING (arrival)
        WHERE NOT is_audit))
