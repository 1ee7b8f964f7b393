WITH returned AS (
    SELECT id_trans_origen AS id_trans, fsum(qty_devuelta) AS units
    FROM (SELECT DISTINCT * FROM silver_devoluciones)
    WHERE estado_devolucion IS DISTINCT FROM 'rejected'
    GROUP BY ALL
)
SELECT categoria_n1, canal_venta, round(fsum(qty_vendida), 6) AS unidades_vendidas,
       coalesce(round(fsum(units), 6), 0) AS unidades_devueltas,
       if(unidades_vendidas > 0, unidades_devueltas / unidades_vendidas, 0) AS tasa_devolucion
FROM (SELECT DISTINCT * FROM fact_ventas)
JOIN dim_productos USING (art_id)
LEFT JOIN returned USING (id_trans)
GROUP BY categoria_n1, canal_venta
