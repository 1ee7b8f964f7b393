WITH versions AS (
    SELECT id_trans, 0 AS run_no, NULL::TIMESTAMP AS loaded_at, struct_pack(*COLUMNS(*)) AS content
    FROM trans_ventas
    UNION ALL
    SELECT id_trans,
           CASE WHEN ingestion_timestamp <= '2025-06-19' THEN 1
                WHEN ingestion_timestamp <= '2025-06-22' THEN 2
                ELSE 4
           END,
           ingestion_timestamp,
           struct_pack(*COLUMNS(* EXCLUDE (ingestion_timestamp, source_system, batch_id)))
    FROM bronze_ventas
), merged AS (
    SELECT run_no, count(*) AS n, max(loaded_at) AS loaded_at,
           last(content ORDER BY loaded_at) AS incoming,
           lag(incoming) OVER (PARTITION BY id_trans ORDER BY run_no) AS stored
    FROM versions GROUP BY id_trans, run_no
)
SELECT run_no::INT AS run_no, coalesce(sum(n), 0)::BIGINT AS rows_read,
       count(n) FILTER (stored IS NULL) AS inserted,
       count(n) FILTER (stored IS NOT NULL AND stored IS DISTINCT FROM incoming) AS updated,
       count(n) FILTER (stored IS NOT DISTINCT FROM incoming) AS unchanged,
       sum(inserted) OVER (ORDER BY run_no)::BIGINT AS stored_rows,
       max(max(loaded_at)) OVER (ORDER BY run_no) AS watermark
FROM range(5) runs(run_no) LEFT JOIN merged USING (run_no)
GROUP BY run_no
QUALIFY run_no > 0
