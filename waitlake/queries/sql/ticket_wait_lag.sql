SELECT a.store_id, lag_minutes, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT a.new_tickets_data) > 1 AND count(DISTINCT b.wait_data) > 1
        THEN round(corr(a.new_tickets_data, b.wait_data), 9) END AS correlation
FROM (SELECT *, unnest([0, 30, 60, 90]) AS lag_minutes FROM clean_readings WHERE new_tickets_data IS NOT NULL) a
JOIN clean_waits b ON b.store_id = a.store_id AND b.obs_date = a.obs_date AND b.minutes = a.minutes + lag_minutes
GROUP BY ALL
