SELECT arrival, store_id, obs_date, coalesce(s.stored_rows, 0) AS stored_rows,
    CASE WHEN state = 'failed' THEN 'source_failed'
        WHEN s.stored_rows IS NULL THEN 'not_stored'
        WHEN state = 'empty' THEN 'ghost'
        WHEN state = 'ragged' THEN 'ragged'
        WHEN n_times <> s.stored_rows THEN 'length_mismatch'
        WHEN arrival IN (SELECT arrival FROM audit_differences) THEN 'cell_mismatch'
        ELSE 'pass' END AS verdict
FROM audit_responses
LEFT JOIN store_days s USING (store_id, obs_date)
