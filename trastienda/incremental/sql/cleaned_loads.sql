-- The audited sales loads, cleaned like the Silver sales but with their buyers as delivered.
WITH trimmed AS (
    SELECT id_trans, id_miembro, id_tienda, art_id, ingestion_timestamp,
           regexp_replace(
               nullif(COLUMNS('fec_|hra_|qty_|precio_|descuento_|tipo_|canal_'), ''),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM bronze_ventas
), typed AS (
    SELECT id_trans, id_miembro, id_tienda, art_id,
           try_cast(regexp_extract(fec_trans, '^\d{4}-\d\d-\d\d$') AS DATE) AS fec_trans,
           hra_trans,
           coalesce(try_cast(regexp_extract(
               COLUMNS('qty_|precio_|descuento_'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
           ) AS DOUBLE), 0),
           tipo_pago, canal_venta, ingestion_timestamp
    FROM trimmed
)
SELECT *, round(qty_vendida * precio_unitario_venta, 6) + 0.0 AS venta_bruta,
       if(venta_bruta > descuento_aplicado, round(venta_bruta - descuento_aplicado, 6), 0)
           AS vr_venta_neto,
       descuento_aplicado > 0 AS ind_venta_descuento
FROM typed
