SELECT payloads.* EXCLUDE (body), state, n_times
FROM payloads
JOIN series_states ON series_states.arrival = payloads.arrival AND NOT is_audit
