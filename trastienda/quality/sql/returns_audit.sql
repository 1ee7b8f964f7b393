SELECT id_devolucion, id_trans_origen, fec_devolucion - fec_trans AS dias_desde_venta,
       CASE WHEN id_trans IS NOT NULL THEN
           round(sum(if(estado_devolucion = 'rejected', 0, qty_devuelta))
                 OVER (PARTITION BY id_trans ORDER BY id_devolucion), 6)
       END AS devuelto_acumulado,
       CASE WHEN id_trans IS NULL THEN 'no_sale'
            WHEN r.art_id IS DISTINCT FROM s.art_id THEN 'other_article'
            WHEN dias_desde_venta IS NULL THEN 'no_date'
            WHEN dias_desde_venta < 0 THEN 'before_sale'
            WHEN devuelto_acumulado > qty_vendida THEN 'too_many_units'
            ELSE 'ok'
       END AS finding
FROM (SELECT DISTINCT * FROM silver_devoluciones) r
LEFT JOIN (SELECT DISTINCT * FROM fact_ventas) s ON id_trans = id_trans_origen
