WITH controls(table_name, row_count, null_dates, control_total) AS (
    SELECT 'mstr_proveedores', count(*), 0, fsum(tiempo_repo_dias) FROM silver_proveedores
    UNION ALL
    SELECT 'mstr_articulos', count(*), count(*) - count(fec_alta), fsum(precio_lista)
    FROM silver_articulos
    UNION ALL
    SELECT 'mstr_tiendas', count(*), count(*) - count(fec_apertura), fsum(metros_cuadrados)
    FROM silver_tiendas
    UNION ALL
    SELECT 'crm_miembros', count(*), count(*) - count(fec_ultima_compra - fec_registro),
           fsum(antiguedad_dias)
    FROM silver_miembros
    UNION ALL
    SELECT 'trans_ventas', count(*), count(*) - count(fec_trans), fsum(vr_venta_neto)
    FROM silver_ventas
    UNION ALL
    SELECT 'inv_stock_diario', count(*), count(*) - count(fec_snapshot), fsum(stock_fisico)
    FROM silver_stock
    UNION ALL
    SELECT 'post_devoluciones', count(*), count(*) - count(fec_devolucion), fsum(vr_reembolso)
    FROM silver_devoluciones
)
SELECT * REPLACE (round(coalesce(control_total, 0), 6) AS control_total) FROM controls
