WITH sides AS (
    SELECT true AS is_source, store_id, obs_date, obs_time,
        [wait_data::DOUBLE, actual_wait_data, calls_data, new_tickets_data] AS metrics
    FROM audit_answers
    JOIN typed_elements USING (arrival)
    WHERE is_audit
    QUALIFY pos = max(pos) OVER (PARTITION BY arrival, obs_time)
    UNION ALL
    SELECT false, store_id, obs_date, obs_time, [wait_data::DOUBLE, actual_wait_data, calls_data, new_tickets_data]
    FROM stored_rows
    SEMI JOIN (SELECT * FROM audit_answers WHERE state = 'ok') USING (store_id, obs_date)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY store_id, obs_date, obs_time)
), times AS (
    SELECT *, list_bool_and(list_transform([1, 2, 3, 4], lambda i: a[i] IS NOT DISTINCT FROM b[i]
        OR coalesce(isfinite(b[i]) AND abs(a[i] - b[i]) <= 1e-5::DOUBLE * greatest(abs(a[i]), abs(b[i])), false))) AS same
    FROM (
        SELECT store_id, obs_date, first(metrics) FILTER (is_source) AS a, first(metrics) FILTER (NOT is_source) AS b
        FROM sides
        GROUP BY store_id, obs_date, obs_time)
)
SELECT obs_date, store_id, count(b) = 0 AS never_saved,
    count(*) FILTER (b IS NULL) AS only_source, count(*) FILTER (a IS NULL) AS only_stored,
    count(*) FILTER (a IS NOT NULL AND b IS NOT NULL AND NOT same) AS n_differing,
    count(*) FILTER (a IS NOT NULL AND b IS NOT NULL AND same) AS n_same
FROM times
GROUP BY ALL
HAVING only_source + only_stored + n_differing > 0
