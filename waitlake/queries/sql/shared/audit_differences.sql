-- The cells that do not match, for each audit response with as many readings as there are stored rows.
WITH kept AS (
    SELECT store_id, obs_date, seq AS pos, obs_time AS stored_time, unnest([1, 2, 3, 4, 5]) AS column_no,
        unnest([CASE WHEN lower(obs_time) <> 'nan' AND obs_time <> '<NA>' THEN obs_time END,
            wait_data::VARCHAR, actual_wait_data::VARCHAR, calls_data::VARCHAR, new_tickets_data::VARCHAR]) AS stored_text,
        unnest([CASE WHEN regexp_full_match(obs_time, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN obs_time::DOUBLE END, wait_data, actual_wait_data, calls_data, new_tickets_data]) AS stored_number
    FROM stored_rows
)
SELECT arrival, store_id, obs_date, pos, column_no,
    ['time', 'wait_data', 'actual_wait_data', 'calls_data', 'new_tickets_data'][column_no] AS column_name,
    stored_time, obs_time AS source_time, stored_number, number AS source_number
FROM audit_responses
JOIN store_days USING (store_id, obs_date)
JOIN series_cells USING (arrival)
JOIN kept USING (store_id, obs_date, pos, column_no)
WHERE is_audit AND state IN ('ok', 'bad_value') AND n_times = stored_rows AND stored_text IS DISTINCT FROM text
    AND NOT coalesce(isfinite(stored_number)
        AND abs(stored_number - number) <= 1e-5::DOUBLE * greatest(abs(stored_number), abs(number)), false)
