WITH steps AS (
    SELECT store_id, obs_date, minutes AS from_minute,
        lead(minutes) OVER (PARTITION BY store_id, obs_date ORDER BY minutes) AS to_minute
    FROM clean_readings
    QUALIFY to_minute IS NOT NULL
), usual AS (
    SELECT store_id, to_minute - from_minute AS usual_step
    FROM steps
    GROUP BY store_id, usual_step
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, usual_step) = 1
)
SELECT * FROM steps JOIN usual USING (store_id) WHERE to_minute - from_minute > 2 * usual_step
