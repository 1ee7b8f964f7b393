SELECT count(*) AS checks_total,
       count(*) FILTER (status = 'PASS') AS checks_passed,
       count(*) FILTER (status = 'FAIL') AS checks_failed,
       (SELECT format('{}/{} successful ({} failed)',
                      count(*) FILTER (success), count(*), count(*) FILTER (NOT success))
        FROM expectation_outcomes) AS expectations_status,
       (SELECT string_agg(severity || ': ' || n, ', ' ORDER BY n DESC, severity)
        FROM (SELECT severity, count(*) AS n FROM error_counts GROUP BY ALL)) AS errors_status
FROM check_statuses
