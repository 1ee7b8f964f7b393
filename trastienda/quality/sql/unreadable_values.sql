WITH delivered AS (
    SELECT 'mstr_proveedores' AS table_name, to_json(t) AS row FROM mstr_proveedores t
    UNION ALL SELECT 'mstr_articulos', to_json(t) FROM mstr_articulos t
    UNION ALL SELECT 'mstr_tiendas', to_json(t) FROM mstr_tiendas t
    UNION ALL SELECT 'crm_miembros', to_json(t) FROM crm_miembros t
    UNION ALL SELECT 'trans_ventas', to_json(t) FROM trans_ventas t
    UNION ALL SELECT 'inv_stock_diario', to_json(t) FROM inv_stock_diario t
    UNION ALL SELECT 'post_devoluciones', to_json(t) FROM post_devoluciones t
), typed_columns AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('mstr_proveedores', ['tiempo_repo_dias', 'calificacion_calidad']),
        ('mstr_articulos', ['precio_lista', 'peso_kg', 'fec_alta']),
        ('mstr_tiendas', ['fec_apertura']),
        ('crm_miembros', ['fec_registro', 'fec_ultima_compra']),
        ('trans_ventas',
         ['fec_trans', 'qty_vendida', 'precio_unitario_venta', 'descuento_aplicado']),
        ('inv_stock_diario',
         ['fec_snapshot', 'stock_fisico', 'stock_transito', 'stock_reservado',
          'stock_minimo_config', 'stock_maximo_config']),
        ('post_devoluciones', ['fec_devolucion', 'qty_devuelta', 'vr_reembolso'])
    ) tables(table_name, names)
), cells AS (
    SELECT table_name, column_name, row,
           regexp_replace(json_extract_string(row, column_name), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
               AS text,
           if(column_name LIKE 'fec%',
              regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL,
              regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS readable
    FROM typed_columns LEFT JOIN delivered USING (table_name)
)
SELECT table_name, column_name, count(row) AS total_rows,
       count(row) FILTER (coalesce(text, '') = '') AS missing_rows,
       count(row) FILTER (text <> '' AND NOT readable) AS unreadable_rows,
       if(total_rows = 0, 0, 100 * unreadable_rows / total_rows) AS unreadable_pct
FROM cells GROUP BY table_name, column_name
