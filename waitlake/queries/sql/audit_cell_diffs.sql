SELECT obs_date, store_id, pos, column_name, stored_time, source_time,
    CASE WHEN column_name <> 'time' THEN stored_number END AS stored_value,
    CASE WHEN column_name <> 'time' THEN source_number END AS source_value
FROM audit_differences
WHERE arrival IN (SELECT arrival FROM audit_answers)
