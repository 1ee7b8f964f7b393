WITH sold AS (
    SELECT art_id, round(fsum(qty_vendida), 6) AS unidades_vendidas FROM fact_ventas GROUP BY ALL
), returned AS (
    SELECT r.art_id, round(fsum(qty_devuelta), 6) AS units
    FROM silver_devoluciones r LEFT JOIN fact_ventas ON id_trans = id_trans_origen
    GROUP BY ALL
)
SELECT art_id, unidades_vendidas, coalesce(units, 0) AS unidades_devueltas,
       if(unidades_vendidas > 0, unidades_devueltas / unidades_vendidas, 0)
           AS tasa_devolucion_articulo
FROM sold LEFT JOIN returned USING (art_id)
