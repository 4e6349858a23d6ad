SELECT * EXCLUDE (arrival, state) FROM audit_verdicts
