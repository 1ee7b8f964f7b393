SELECT source_system, batch_id, min(l.ingestion_timestamp) AS ingestion_timestamp,
       count(*) AS tables_loaded,
       coalesce(sum(l.records_processed), 0)::BIGINT AS records_processed,
       coalesce(round(fsum(l.file_size_mb), 6), 0) AS file_size_mb,
       coalesce(round(fsum(l.duration_seconds), 6), 0) AS duration_seconds,
       sum(l.records_processed) FILTER (l.duration_seconds IS NOT NULL) / nullif(
           round(fsum(l.duration_seconds) FILTER (l.records_processed IS NOT NULL), 6), 0
       ) AS records_per_second,
       list_filter(
           ['crm_miembros', 'inv_stock_diario', 'mstr_articulos', 'mstr_proveedores',
            'mstr_tiendas', 'post_devoluciones', 'trans_ventas'],
           lambda name: NOT list_contains(list(table_name), name)
       ) AS missing_tables
FROM (SELECT DISTINCT * FROM ctl_ingest_log) l
GROUP BY source_system, batch_id
