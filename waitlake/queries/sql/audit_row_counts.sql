SELECT obs_date, store_id, stored_rows, source_rows, verdict
FROM audit_verdicts
WHERE verdict IN ('ghost', 'length_mismatch')
