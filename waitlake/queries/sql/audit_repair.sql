SELECT obs_date, store_id, CASE WHEN state = 'empty' THEN 'deleted' ELSE 'replaced' END AS action,
    stored_rows AS rows_before, count(pos) AS rows_after, sum(wait_data)::BIGINT AS wait_sum_after
FROM audit_verdicts
LEFT JOIN (SELECT * FROM typed_elements WHERE is_audit) USING (arrival)
WHERE state = 'empty' OR (state = 'ok' AND verdict <> 'pass')
GROUP BY ALL
