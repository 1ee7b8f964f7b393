-- One step for each report of a system, carrying the runs opened so far and those still running.
WITH RECURSIVE reports AS (
    SELECT *, row_number() OVER (PARTITION BY source_system ORDER BY event_time, event_id) AS n
    FROM (SELECT DISTINCT * FROM ctl_run_events WHERE event_type IN ('start', 'end'))
), steps AS (
    SELECT *, (
        SELECT max(s.n) FROM reports s
        WHERE s.source_system = r.source_system AND s.event_type = 'start' AND s.n <= r.n
          AND (s.run_id = r.run_id OR r.run_id IS NULL)
    ) AS last_opened
    FROM reports r
), replay(source_system, n, target, running) AS (
    SELECT DISTINCT source_system, 0::BIGINT, NULL::BIGINT, []::BIGINT[] FROM reports
    UNION ALL
    SELECT source_system, n, run,
           [other FOR other IN running IF other IS DISTINCT FROM run]
               || if(run > 0 AND (event_type = 'start' OR run_status = 'running'), [run], [])
    FROM (
        SELECT s.*, running,
               coalesce(if(event_type = 'end' AND run_id IS NULL, list_max(running), NULL),
                        last_opened) AS run
        FROM replay p JOIN steps s ON s.source_system = p.source_system AND s.n = p.n + 1
    )
), last_ends AS (
    SELECT * FROM reports JOIN replay USING (source_system, n)
    WHERE event_type = 'end'
    QUALIFY n = max(n) OVER (PARTITION BY source_system, target)
)
SELECT s.event_id AS start_event_id, s.source_system, s.run_id,
       if(e.n IS NULL, 'running', coalesce(e.run_status, 'success')) AS run_status,
       s.execution_mode, s.orchestrator, s.event_time AS started_at, e.event_time AS finished_at,
       (epoch_us(e.event_time) - epoch_us(s.event_time) + 5000) // 10000 / 100 AS duration_seconds,
       if(e.n IS NULL, 0, e.tables_processed) AS tables_processed,
       if(e.n IS NULL, 0, e.records_processed) AS records_processed,
       coalesce(e.event_time, s.event_time) AS updated_at
FROM reports s LEFT JOIN last_ends e ON e.source_system = s.source_system AND e.target = s.n
WHERE s.event_type = 'start'
