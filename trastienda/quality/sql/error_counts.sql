-- The error table without its time and free text.
WITH rules(table_name, error_type, severity, records_affected) AS (
    SELECT 'fact_ventas', 'NEGATIVE_NET_SALE', 'high', count(*)
    FROM fact_ventas WHERE vr_venta_neto < 0
    UNION ALL
    SELECT 'fact_ventas', 'MISSING_MEMBER_ID', 'medium', count(*)
    FROM fact_ventas WHERE id_miembro IS NULL
    UNION ALL
    SELECT 'fact_inventario', 'NEGATIVE_INVENTORY_COVERAGE', 'high', count(*)
    FROM fact_inventario WHERE cobertura_dias < 0
    UNION ALL
    SELECT 'fact_devoluciones', 'INVALID_RETURN_RATE', 'high', count(*)
    FROM fact_devoluciones WHERE tasa_devolucion_articulo < 0 OR tasa_devolucion_articulo > 1
)
SELECT * FROM rules WHERE records_affected > 0
UNION ALL
SELECT 'pipeline', 'NO_ERRORS_DETECTED', 'info', 0 FROM rules HAVING sum(records_affected) = 0
