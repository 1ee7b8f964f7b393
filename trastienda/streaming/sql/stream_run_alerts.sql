SELECT event_id, source_system, run_id, 'FAILED' AS alert, event_time AS alert_time
FROM ctl_run_events
WHERE event_type = 'end' AND run_status = 'failed'
UNION
SELECT event_id, source_system, run_id, 'TIMEOUT', event_time + INTERVAL 1 HOUR
FROM ctl_run_events s
WHERE event_type = 'start'
  AND event_time + INTERVAL 1 HOUR < (SELECT max(event_time) FROM ctl_run_events)
  AND NOT EXISTS (
      SELECT * FROM ctl_run_events e
      WHERE e.event_type = 'end' AND e.source_system = s.source_system
        AND (e.run_id = s.run_id OR e.run_id IS NULL)
        AND e.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 1 HOUR
  )
