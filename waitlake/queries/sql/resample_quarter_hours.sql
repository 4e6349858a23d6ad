WITH grid AS (
    SELECT store_id, obs_date, unnest(generate_series((min(minutes) + 14) // 15 * 15, max(minutes), 15))::INT AS grid_minute
    FROM clean_waits
    GROUP BY store_id, obs_date
)
SELECT g.store_id, g.obs_date, grid_minute,
    CASE WHEN a.minutes = grid_minute THEN a.wait_data
        WHEN b.minutes - a.minutes <= 60
        THEN a.wait_data + (b.wait_data::DOUBLE - a.wait_data) * (grid_minute - a.minutes) / (b.minutes - a.minutes)
        END AS wait,
    CASE WHEN a.minutes = grid_minute THEN 'measured' WHEN b.minutes - a.minutes <= 60 THEN 'interpolated'
        ELSE 'missing' END AS origin
FROM grid g
ASOF JOIN clean_waits a ON a.store_id = g.store_id AND a.obs_date = g.obs_date AND grid_minute >= a.minutes
ASOF JOIN clean_waits b ON b.store_id = g.store_id AND b.obs_date = g.obs_date AND grid_minute <= b.minutes
