WITH trimmed AS (
    SELECT id_devolucion, id_trans_origen, art_id, id_tienda,
           regexp_replace(
               nullif(COLUMNS(* EXCLUDE (id_devolucion, id_trans_origen, art_id, id_tienda)), ''),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM post_devoluciones
), typed AS (
    SELECT * EXCLUDE (qty_devuelta, vr_reembolso),
           coalesce(try_cast(regexp_extract(
               COLUMNS('qty_devuelta|vr_reembolso'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
           ) AS DOUBLE), 0)
    FROM trimmed
)
SELECT id_devolucion, id_trans_origen, art_id, id_tienda,
       try_cast(regexp_extract(fec_devolucion, '^\d{4}-\d\d-\d\d$') AS DATE) AS fec_devolucion,
       greatest(qty_devuelta, 0) AS qty_devuelta,
       motivo_cod, canal_devolucion, estado_devolucion,
       greatest(vr_reembolso, 0) AS vr_reembolso,
       CASE motivo_cod
           WHEN 'DAMAGED' THEN 'Producto dañado'
           WHEN 'WRONG_ITEM' THEN 'Producto incorrecto'
           WHEN 'LATE_DELIVERY' THEN 'Entrega tardía'
           WHEN 'CUSTOMER_REGRET' THEN 'Arrepentimiento del cliente'
           WHEN 'QUALITY_ISSUE' THEN 'Problema de calidad'
           ELSE 'Motivo no clasificado'
       END AS motivo_desc
FROM typed
