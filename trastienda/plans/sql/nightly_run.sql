WITH tasks(position, task, records) AS (
    SELECT 1, 'register_start', NULL
    UNION ALL SELECT 2, 'bronze_ingest', sum(row_count) FROM source_row_counts
    UNION ALL SELECT 3, 'silver_layer_build', sum(row_count) FROM silver_layer_build
    UNION ALL SELECT 4, 'gold_layer_build', sum(row_count) FROM gold_layer_build
    UNION ALL SELECT 5, 'kpi_partitioned_write', count(*) FROM kpi_ventas_diarias
    UNION ALL SELECT 6, 'quality_report', count(*) FROM check_statuses WHERE status = 'FAIL'
    UNION ALL SELECT 7, 'expectation_suite', count(*) FROM expectation_outcomes WHERE NOT success
    UNION ALL SELECT 8, 'error_table', count(*) FROM error_counts
    UNION ALL SELECT 9, 'execution_report', NULL
    UNION ALL SELECT 10, 'run_notification', NULL
    UNION ALL SELECT 11, 'publish_gold', sum(row_count) FROM gold_layer_build
    UNION ALL SELECT 12, 'register_end', sum(row_count) FROM source_row_counts
)
SELECT position, task, if(position IN (6, 7) AND records > 0, 'warning', 'success') AS state,
       records::BIGINT AS records
FROM tasks
