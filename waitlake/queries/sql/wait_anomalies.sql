SELECT store_id, obs_date, mean_wait, usual_wait, spread, 0.6745::DOUBLE * (mean_wait - usual_wait) / spread AS score
FROM (
    SELECT *, median(abs(mean_wait - usual_wait)) OVER (PARTITION BY store_id, is_weekend) AS spread
    FROM (
        SELECT *, median(mean_wait) OVER peers AS usual_wait, count(*) OVER peers AS n_days
        FROM (
            SELECT store_id, obs_date, isodow(obs_date) >= 6 AS is_weekend, sum(wait_data)::DOUBLE / count(*) AS mean_wait
            FROM clean_waits
            GROUP BY ALL)
        WINDOW peers AS (PARTITION BY store_id, is_weekend)))
WHERE n_days >= 5 AND spread > 0 AND abs(score) > 3.5
