WITH filled AS (
    SELECT 'mstr_proveedores' AS table_name, count(COLUMNS(*)) FROM silver_proveedores
    UNION ALL BY NAME SELECT 'mstr_articulos' AS table_name, count(COLUMNS(*)) FROM silver_articulos
    UNION ALL BY NAME SELECT 'mstr_tiendas' AS table_name, count(COLUMNS(*)) FROM silver_tiendas
    UNION ALL BY NAME SELECT 'crm_miembros' AS table_name, count(COLUMNS(*)) FROM silver_miembros
    UNION ALL BY NAME SELECT 'trans_ventas' AS table_name, count(COLUMNS(*)) FROM silver_ventas
    UNION ALL BY NAME SELECT 'inv_stock_diario' AS table_name, count(COLUMNS(*)) FROM silver_stock
    UNION ALL BY NAME
    SELECT 'post_devoluciones' AS table_name, count(COLUMNS(*)) FROM silver_devoluciones
)
SELECT table_name, column_name, row_count - n AS null_rows,
       if(row_count = 0, 0, 100 * null_rows / row_count) AS null_pct,
       row_number() OVER (PARTITION BY table_name ORDER BY n, column_name)::INT AS position
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE n)
JOIN source_row_counts USING (table_name)
