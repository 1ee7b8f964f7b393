WITH dated AS (
    SELECT *, if(fec_trans <= ingestion_timestamp, fec_trans, NULL) AS day FROM cleaned_loads
), loads AS (
    SELECT ingestion_timestamp, max(max(day)) OVER (
        ORDER BY ingestion_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 3 AS watermark
    FROM dated GROUP BY ingestion_timestamp
)
SELECT ingestion_timestamp, watermark,
       count(day) FILTER ((day < watermark) IS NOT TRUE) AS on_time_rows,
       count(day) FILTER (day < watermark) AS late_rows,
       count(*) - count(day) AS invalid_rows,
       round(fsum(if(day < watermark, vr_venta_neto, 0)), 6) AS late_net
FROM dated JOIN loads USING (ingestion_timestamp)
GROUP BY ALL
