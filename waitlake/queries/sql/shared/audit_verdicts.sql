SELECT obs_date, store_id, arrival, state, stored_rows,
    CASE WHEN state <> 'ragged' THEN n_times END::BIGINT AS source_rows,
    CASE WHEN state IS NULL THEN 'no_answer'
        WHEN state = 'empty' THEN 'ghost'
        WHEN state = 'ragged' THEN 'ragged'
        WHEN n_times <> stored_rows THEN 'length_mismatch'
        WHEN first_pos IS NOT NULL THEN 'cell_mismatch'
        ELSE 'pass' END AS verdict,
    first_pos, first_column
FROM store_days
LEFT JOIN audit_answers USING (store_id, obs_date)
LEFT JOIN (
    SELECT DISTINCT ON (arrival) arrival, pos AS first_pos, column_name AS first_column
    FROM audit_differences
    ORDER BY arrival, pos, column_no
) USING (arrival)
