SELECT f.store_id, min(f.arrival) AS first_arrival, max(f.arrival) AS last_arrival, count(*) AS n_failures,
    r.arrival AS recovered_arrival
FROM (SELECT * FROM responses WHERE state = 'failed') f
ASOF LEFT JOIN (SELECT * FROM responses WHERE state <> 'failed') r ON r.store_id = f.store_id AND f.arrival < r.arrival
GROUP BY f.store_id, r.arrival
HAVING count(*) >= 3
