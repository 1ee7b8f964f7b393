WITH trimmed AS (
    SELECT id_snapshot, art_id, id_tienda, ingestion_timestamp,
           regexp_replace(
               nullif(COLUMNS('fec_snapshot|stock_'), ''),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM (SELECT * FROM inv_stock_diario UNION ALL BY NAME SELECT * FROM bronze_stock)
    QUALIFY row_number() OVER (
        PARTITION BY id_snapshot ORDER BY ingestion_timestamp DESC NULLS LAST
    ) = 1
), typed AS (
    SELECT id_snapshot, art_id, id_tienda, ingestion_timestamp,
           try_cast(regexp_extract(fec_snapshot, '^\d{4}-\d\d-\d\d$') AS DATE) AS fec_snapshot,
           coalesce(try_cast(regexp_extract(
               COLUMNS('stock_'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
           ) AS DOUBLE), 0)
    FROM trimmed
)
SELECT id_snapshot, art_id, id_tienda, fec_snapshot, greatest(COLUMNS('stock_'), 0),
       ingestion_timestamp
FROM typed
