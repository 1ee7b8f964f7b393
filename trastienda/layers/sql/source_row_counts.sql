SELECT 'mstr_proveedores' AS table_name, count(*) AS row_count FROM mstr_proveedores
UNION ALL SELECT 'mstr_articulos', count(*) FROM mstr_articulos
UNION ALL SELECT 'mstr_tiendas', count(*) FROM mstr_tiendas
UNION ALL SELECT 'crm_miembros', count(*) FROM crm_miembros
UNION ALL SELECT 'trans_ventas', count(*) FROM trans_ventas
UNION ALL SELECT 'inv_stock_diario', count(*) FROM inv_stock_diario
UNION ALL SELECT 'post_devoluciones', count(*) FROM post_devoluciones
