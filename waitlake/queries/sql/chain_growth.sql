SELECT *, sum(n_opened) OVER (PARTITION BY region ORDER BY month_start)::BIGINT AS n_total
FROM (
    SELECT region, date_trunc('month', earliest_date)::DATE AS month_start, count(*) AS n_opened
    FROM known_stores
    JOIN open_dates USING (store_id)
    GROUP BY ALL)
