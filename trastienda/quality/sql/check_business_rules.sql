WITH rules(table_name, check_name, rows_checked, violations) AS (
    SELECT 'dim_clientes', 'anonymous_exists', count(*), 1 - count(*) FILTER (id_miembro = 0)
    FROM dim_clientes
    UNION ALL
    SELECT 'fact_ventas', 'net_not_negative', count(*),
           count(*) FILTER ((vr_venta_neto >= 0) IS NOT TRUE)
    FROM fact_ventas
    UNION ALL
    SELECT 'fact_inventario', 'coverage_present', count(*), count(*) - count(cobertura_dias)
    FROM fact_inventario
    UNION ALL
    SELECT 'fact_inventario', 'alert_needs_consumption', count(*),
           count(*) FILTER (alerta_quiebre AND (promedio_consumo_14dias > 0) IS NOT TRUE)
    FROM fact_inventario
    UNION ALL
    SELECT 'fact_devoluciones', 'return_rate_not_negative', count(*),
           count(*) FILTER ((tasa_devolucion_articulo >= 0) IS NOT TRUE)
    FROM fact_devoluciones
    UNION ALL
    SELECT 'fact_rfm_clientes', 'scores_in_range', count(*),
           count(*) FILTER (NOT list_has_all([1, 2, 3, 4, 5], [r_score, f_score, m_score]))
    FROM fact_rfm_clientes
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM rules
