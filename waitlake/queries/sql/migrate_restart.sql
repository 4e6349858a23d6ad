SELECT obs_date,
    CASE WHEN is_listed THEN 'skipped' WHEN obs_date < DATE '2024-01-31' THEN 'first_run' ELSE 'second_run' END AS outcome,
    count(DISTINCT file_path) FILTER (NOT is_listed) AS n_files, count(line_no) FILTER (NOT is_listed) AS n_rows
FROM (SELECT *, obs_date IN (SELECT obs_date FROM listed_days) AS is_listed FROM legacy_states WHERE state = 'ok')
LEFT JOIN legacy_lines USING (file_path, obs_date)
GROUP BY obs_date, is_listed
