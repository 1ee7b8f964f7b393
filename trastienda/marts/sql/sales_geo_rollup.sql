SELECT date_trunc('month', fec_trans)::DATE AS mes,
       CASE grouping(id_pais, id_ciudad, id_tienda)
           WHEN 0 THEN 'tienda' WHEN 1 THEN 'ciudad' WHEN 3 THEN 'pais' ELSE 'total'
       END AS nivel,
       id_pais, id_ciudad, id_tienda, round(fsum(vr_venta_neto), 6) AS ventas_netas,
       count(DISTINCT id_trans) AS transacciones, count(DISTINCT nullif(id_miembro, 0)) AS clientes
FROM fact_ventas JOIN dim_tiendas USING (id_tienda)
WHERE fec_trans IS NOT NULL
GROUP BY mes, ROLLUP (id_pais, id_ciudad, id_tienda)
