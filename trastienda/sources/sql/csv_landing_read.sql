WITH split AS (
    SELECT file_name, line_no,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){11}') AS well_formed,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM landing_ventas
    WHERE raw_line NOT IN ('', 'id_trans,id_miembro,id_tienda,art_id,fec_trans,hra_trans,'
        || 'qty_vendida,precio_unitario_venta,descuento_aplicado,tipo_pago,canal_venta')
), assessed AS (
    SELECT file_name, line_no, fields,
           [try_cast(regexp_extract(f, '^(-?\d+)(\.0)?$', 1) AS BIGINT) FOR f IN fields[:4]] AS ids,
           CASE WHEN NOT well_formed THEN 'bad_shape'
                WHEN ids[1] IS NULL OR list_count(ids) < list_count(fields[:4]) THEN 'bad_id'
                ELSE 'ok'
           END AS status
    FROM split
)
SELECT file_name, line_no, status,
       ids[1] AS id_trans, ids[2] AS id_miembro, ids[3] AS id_tienda, ids[4] AS art_id,
       fields[5] AS fec_trans, fields[6] AS hra_trans, fields[7] AS qty_vendida,
       fields[8] AS precio_unitario_venta, fields[9] AS descuento_aplicado,
       fields[10] AS tipo_pago, fields[11] AS canal_venta
FROM assessed WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM assessed WHERE status <> 'ok'
