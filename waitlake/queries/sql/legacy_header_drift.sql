SELECT obs_date, column_name,
    column_name IN ('time', 'wait_data', 'actual_wait_data', 'calls_data', 'new_tickets_data') AS is_core,
    count(DISTINCT file_path) AS n_files, max(files_of_day) - count(DISTINCT file_path) AS n_files_without,
    count(field) AS n_values
FROM (SELECT *, count(*) OVER (PARTITION BY obs_date) AS files_of_day FROM legacy_states WHERE state = 'ok')
JOIN (SELECT file_path, field AS column_name FROM legacy_cells WHERE line_no = 0) USING (file_path)
LEFT JOIN legacy_fields USING (file_path, column_name)
GROUP BY obs_date, column_name
