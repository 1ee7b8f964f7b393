WITH controls(table_name, row_count, control_total) AS (
    SELECT 'dim_productos', count(*), fsum(margen_estimado_valor) FROM dim_productos
    UNION ALL SELECT 'dim_tiendas', count(*), fsum(metros_cuadrados) FROM dim_tiendas
    UNION ALL SELECT 'dim_clientes', count(*), fsum(antiguedad_dias) FROM dim_clientes
    UNION ALL SELECT 'fact_ventas', count(*), fsum(vr_venta_neto) FROM fact_ventas
    UNION ALL SELECT 'fact_inventario', count(*), fsum(promedio_consumo_14dias) FROM fact_inventario
    UNION ALL SELECT 'fact_devoluciones', count(*), fsum(vr_reembolso) FROM fact_devoluciones
    UNION ALL SELECT 'fact_rfm_clientes', count(*), fsum(valor_monetario_90d) FROM fact_rfm_clientes
    UNION ALL SELECT 'kpi_ventas_diarias', count(*), fsum(ventas_netas) FROM kpi_ventas_diarias
    UNION ALL
    SELECT 'kpi_top_articulos_categoria', count(*), fsum(ventas_netas)
    FROM kpi_top_articulos_categoria
)
SELECT * REPLACE (coalesce(control_total, 0) AS control_total) FROM controls
