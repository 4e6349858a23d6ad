WITH missing AS (
    SELECT store_id, unnest(generate_series(
        min(obs_date), (SELECT max(obs_date) FROM observations), INTERVAL 1 DAY))::DATE AS obs_date
    FROM observations
    GROUP BY store_id
    EXCEPT
    SELECT store_id, obs_date FROM observations
)
SELECT store_id, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*)::INT AS n_days,
    max(obs_date) = (SELECT max(obs_date) FROM observations) AS ongoing
FROM (SELECT *, obs_date - row_number() OVER (PARTITION BY store_id ORDER BY obs_date)::INT AS run FROM missing)
GROUP BY store_id, run
