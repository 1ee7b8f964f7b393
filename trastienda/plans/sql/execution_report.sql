WITH sections(section, available, entries, problems) AS (
    SELECT 'source_db_load', false, NULL, NULL
    UNION ALL SELECT 'bronze_ingest', true, sum(row_count), 0 FROM source_row_counts
    UNION ALL SELECT 'kpi_partitioned_write', true, count(*), 0 FROM kpi_ventas_diarias
    UNION ALL SELECT 'quality_report', true, count(*), count_if(status = 'FAIL') FROM check_statuses
    UNION ALL
    SELECT 'expectation_suite', true, count(*), count_if(NOT success) FROM expectation_outcomes
    UNION ALL SELECT 'error_table', true, count(*), sum(records_affected) FROM error_counts
)
SELECT section, available, entries::BIGINT AS entries, problems::BIGINT AS problems FROM sections
