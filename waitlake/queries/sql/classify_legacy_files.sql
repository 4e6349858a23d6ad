SELECT file_path, state, obs_date, region, store_id, store_name,
    CASE WHEN state = 'ok' THEN (SELECT count(*) FROM legacy_lines l WHERE l.file_path = f.file_path) END AS n_rows,
    state = 'ok' AND obs_date NOT IN (SELECT obs_date FROM listed_days) AS to_convert
FROM legacy_states f
