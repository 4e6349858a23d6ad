SELECT obs_date, CASE WHEN obs_date < DATE '2024-03-01' THEN 1 ELSE 2 END AS written_by,
    (SELECT count(*) FROM observations o WHERE o.obs_date = i.obs_date) AS rows_before,
    (SELECT count(*) FROM known_readings k WHERE k.obs_date = i.obs_date) AS incoming_rows,
    count(DISTINCT store_id) AS n_stores, count(*) AS n_rows, sum(wait_data)::BIGINT AS wait_sum
FROM ingested_rows i
GROUP BY obs_date
