WITH runs AS (
    SELECT run_id, coalesce(chunk_days, 1) AS size, coalesce(scan_mode = 'fastscan', false) AS fastscan,
        try_cast(coalesce(start_date, yesterday) AS DATE) AS first_day,
        try_cast(coalesce(end_date, yesterday) AS DATE) AS last_day
    FROM (SELECT *, ((started_at + INTERVAL 8 HOUR)::DATE - 1)::VARCHAR AS yesterday FROM crawl_runs)
    WHERE regexp_full_match(coalesce(start_date, yesterday), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND regexp_full_match(coalesce(end_date, yesterday), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY min(n) DESC)::INT AS chunk_rank,
    min(first_day + n::INT) AS chunk_start, max(first_day + n::INT) AS chunk_end, fastscan
FROM (SELECT *, unnest(generate_series(0, last_day - first_day)) AS n FROM runs WHERE size >= 1)
GROUP BY run_id, fastscan, n // size
