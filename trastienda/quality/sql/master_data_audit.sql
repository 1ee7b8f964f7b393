SELECT 'mstr_articulos' AS table_name, art_id AS row_id, 'shared_barcode' AS finding
FROM silver_articulos
WHERE cod_barra <> '' QUALIFY count(*) OVER (PARTITION BY cod_barra) > 1
UNION ALL
SELECT 'mstr_articulos', art_id, 'unknown_supplier'
FROM silver_articulos ANTI JOIN mstr_proveedores USING (id_proveedor)
UNION ALL
SELECT 'mstr_articulos', art_id, 'no_margin_for_category'
FROM dim_productos
WHERE margen_estimado_pct = 0.2 AND categoria_n1 IS DISTINCT FROM 'Bebes y maternidad'
UNION ALL
SELECT 'mstr_articulos', art_id, 'no_list_price' FROM silver_articulos WHERE precio_lista <= 0
UNION ALL
SELECT 'mstr_tiendas', id_tienda, 'no_format' FROM dim_tiendas WHERE tipo_tienda = 'No clasificado'
UNION ALL
SELECT 'mstr_tiendas', id_tienda, 'no_distribution_zone'
FROM dim_tiendas WHERE zona_distribucion_asignada = 'Zona no clasificada'
