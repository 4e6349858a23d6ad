WITH meals AS (
    SELECT store_id, isodow(obs_date) >= 6 AS is_weekend, minutes // 30 * 30 AS slot, wait_data,
        CASE WHEN minutes BETWEEN 660 AND 839 THEN 'lunch' WHEN minutes BETWEEN 1020 AND 1259 THEN 'dinner' END AS meal
    FROM clean_waits
)
SELECT DISTINCT ON (store_id, is_weekend, meal) store_id, is_weekend, meal, slot AS best_slot, best_wait, meal_wait
FROM (SELECT store_id, is_weekend, meal, slot, sum(wait_data)::DOUBLE / count(*) AS best_wait FROM meals GROUP BY ALL)
JOIN (SELECT store_id, is_weekend, meal, avg(wait_data) AS meal_wait FROM meals GROUP BY ALL)
    USING (store_id, is_weekend, meal)
ORDER BY best_wait, slot
