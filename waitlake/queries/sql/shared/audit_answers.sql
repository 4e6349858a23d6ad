SELECT *
FROM audit_responses
WHERE state <> 'failed'
QUALIFY arrival = max(arrival) OVER (PARTITION BY store_id, obs_date)
