SELECT store_id, least(o.earliest_date, candidate_date) AS earliest_date, candidate_date
FROM open_dates o
FULL JOIN (
    SELECT store_id, min(oldest) AS candidate_date
    FROM (SELECT arrival, store_id, chunk_start, min(obs_date) AS oldest FROM known_readings GROUP BY ALL)
    WHERE oldest > chunk_start
    GROUP BY ALL
) USING (store_id)
