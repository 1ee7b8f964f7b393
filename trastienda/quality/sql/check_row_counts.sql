SELECT 'bronze' AS layer, table_name, 'minimum_rows' AS check_name, row_count,
       expected::BIGINT AS expected, if(row_count >= expected, 'PASS', 'FAIL') AS status
FROM source_row_counts
JOIN (VALUES ('mstr_proveedores', 800), ('mstr_articulos', 5000), ('mstr_tiendas', 150),
             ('crm_miembros', 50000), ('trans_ventas', 1000000), ('inv_stock_diario', 750000),
             ('post_devoluciones', 50000)) minimums(table_name, expected) USING (table_name)
UNION ALL
SELECT 'gold', table_name, 'exact_rows', row_count, expected,
       if(row_count = expected, 'PASS', 'FAIL')
FROM gold_layer_build
JOIN (VALUES ('dim_productos', 5000), ('dim_tiendas', 150), ('dim_clientes', 50001),
             ('fact_ventas', 1000000), ('fact_inventario', 750000), ('fact_devoluciones', 50000)
     ) sizes(table_name, expected) USING (table_name)
