SELECT a.arrival, store_id, obs_date, state, n_times
FROM audit_payloads a
JOIN series_states ON series_states.arrival = a.arrival AND is_audit
