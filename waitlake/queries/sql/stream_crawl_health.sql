SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_responses, count(*) FILTER (state = 'ok') AS n_ok,
    count(*) FILTER (state = 'empty') AS n_empty, count(*) FILTER (state = 'failed') AS n_failed,
    count(*) FILTER (state IN ('ragged', 'bad_value')) AS n_rejected, n_failed / n_responses AS failure_share
FROM responses
GROUP BY hour_start
