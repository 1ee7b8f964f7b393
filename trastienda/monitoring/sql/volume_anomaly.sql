WITH loads AS (
    SELECT batch_id, table_name, source_system, ingestion_timestamp, records_processed,
           sum(records_processed) OVER recent AS total, count(*) OVER recent::HUGEINT AS n
    FROM (SELECT DISTINCT * FROM ctl_ingest_log WHERE records_processed IS NOT NULL)
    WINDOW recent AS (PARTITION BY source_system, table_name ORDER BY ingestion_timestamp, batch_id
                      ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (total, n), total / n AS expected,
       if(total > 0, 100 * (records_processed * n - total) / total, NULL) AS diff_pct,
       coalesce(10 * abs(records_processed * n - total) > 3 * total, false) AS anomaly
FROM loads
