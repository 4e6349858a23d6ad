SELECT file_path, obs_date, region, store_id, store_name,
    CASE WHEN NOT has_shape THEN 'ignored'
        WHEN NOT is_valid THEN 'bad_name'
        WHEN file_path NOT IN (
                SELECT file_path FROM legacy_cells WHERE line_no = 0 GROUP BY ALL HAVING count(DISTINCT field) = count(*))
            OR file_path IN (SELECT file_path FROM legacy_cells WHERE has_open_quote)
            OR file_path IN (
                SELECT file_path
                FROM legacy_fields
                WHERE column_name IS NULL OR (lower(field) <> 'nan' AND field <> '<NA>'
                    AND column_name IN ('wait_data', 'actual_wait_data', 'calls_data', 'new_tickets_data')
                    AND (NOT regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        OR (column_name LIKE '%wait_data'
                            AND try_cast(field AS BIGINT) IS DISTINCT FROM try_cast(field AS DOUBLE)))))
            THEN 'bad_content'
        ELSE 'ok' END AS state
FROM legacy_names
