WITH by_status AS (
    SELECT source_system, run_status, count(*) AS runs,
           round(fsum(duration_seconds), 6) / count(duration_seconds) AS mean_duration_seconds
    FROM run_history GROUP BY ALL
), systems AS (
    SELECT source_system, count(*) OVER (PARTITION BY source_system) AS total_runs,
           run_id AS last_run_id, run_status AS last_run_status, updated_at AS last_updated_at
    FROM run_history
    QUALIFY row_number() OVER (
        PARTITION BY source_system ORDER BY updated_at DESC, start_event_id DESC
    ) = 1
)
SELECT * FROM by_status JOIN systems USING (source_system)
