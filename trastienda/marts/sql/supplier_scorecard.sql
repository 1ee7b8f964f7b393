WITH figures AS (
    SELECT art_id, true AS is_article FROM mstr_articulos
    UNION ALL BY NAME SELECT art_id, vr_venta_neto FROM fact_ventas
    UNION ALL BY NAME SELECT art_id, alerta_quiebre FROM fact_inventario
    UNION ALL BY NAME
    SELECT art_id, unidades_vendidas AS sold, unidades_devueltas AS returned FROM return_rate
)
SELECT id_proveedor, calificacion_calidad, count(is_article) AS articulos,
       coalesce(round(fsum(vr_venta_neto), 6), 0) AS ventas_netas,
       coalesce(round(fsum(sold), 6), 0) AS unidades_vendidas,
       coalesce(round(fsum(returned), 6), 0) AS unidades_devueltas,
       if(unidades_vendidas > 0, unidades_devueltas / unidades_vendidas, 0) AS tasa_devolucion,
       count(alerta_quiebre) AS conteos, count(*) FILTER (alerta_quiebre) AS alertas
FROM silver_proveedores
LEFT JOIN mstr_articulos USING (id_proveedor)
LEFT JOIN figures USING (art_id)
GROUP BY id_proveedor, calificacion_calidad
