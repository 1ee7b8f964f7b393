-- The rows of all Silver tables in one shape, for the profiles.
SELECT 'mstr_proveedores' AS table_name, to_json(t) AS row FROM silver_proveedores t
UNION ALL SELECT 'mstr_articulos', to_json(t) FROM silver_articulos t
UNION ALL SELECT 'mstr_tiendas', to_json(t) FROM silver_tiendas t
UNION ALL SELECT 'crm_miembros', to_json(t) FROM silver_miembros t
UNION ALL SELECT 'trans_ventas', to_json(t) FROM silver_ventas t
UNION ALL SELECT 'inv_stock_diario', to_json(t) FROM silver_stock t
UNION ALL SELECT 'post_devoluciones', to_json(t) FROM silver_devoluciones t
