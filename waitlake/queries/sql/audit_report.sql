SELECT obs_date, count(*) AS n_tested, count(*) FILTER (verdict = 'pass') AS n_passed,
    count(*) FILTER (verdict <> 'pass') AS n_failed, n_failed = 0 AS all_clear
FROM audit_verdicts
GROUP BY ROLLUP (obs_date)
