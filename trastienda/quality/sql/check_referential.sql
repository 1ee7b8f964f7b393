WITH uses(table_name, check_name, key, found) AS (
    SELECT 'fact_ventas', 'id_miembro', id_miembro,
           id_miembro IN (SELECT id_miembro FROM dim_clientes)
    FROM fact_ventas
    UNION ALL
    SELECT 'fact_ventas', 'art_id', art_id, art_id IN (SELECT art_id FROM dim_productos)
    FROM fact_ventas
    UNION ALL
    SELECT 'fact_ventas', 'id_tienda', id_tienda, id_tienda IN (SELECT id_tienda FROM dim_tiendas)
    FROM fact_ventas
    UNION ALL
    SELECT 'fact_inventario', 'art_id', art_id, art_id IN (SELECT art_id FROM dim_productos)
    FROM fact_inventario
    UNION ALL
    SELECT 'fact_devoluciones', 'id_trans_origen', id_trans_origen,
           id_trans_origen IN (SELECT id_trans FROM fact_ventas)
    FROM fact_devoluciones
)
SELECT table_name, check_name, count(uses.table_name) AS rows_checked,
       count(uses.table_name) FILTER (found IS NOT TRUE) AS violations,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS missing_keys,
       if(violations = 0, 'PASS', 'FAIL') AS status
FROM (VALUES ('fact_ventas', 'id_miembro'), ('fact_ventas', 'art_id'), ('fact_ventas', 'id_tienda'),
             ('fact_inventario', 'art_id'), ('fact_devoluciones', 'id_trans_origen')
     ) checks(table_name, check_name)
LEFT JOIN uses USING (table_name, check_name)
GROUP BY table_name, check_name
