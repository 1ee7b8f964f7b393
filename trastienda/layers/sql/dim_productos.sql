SELECT art_id, cod_barra, desc_art,
       id_categ_n1 AS categoria_n1, id_categ_n2 AS categoria_n2, id_categ_n3 AS categoria_n3,
       id_proveedor, razon_social AS proveedor, pais_origen, tiempo_repo_dias, calificacion_calidad,
       precio_lista,
       CASE id_categ_n1
           WHEN 'Alimentos y bebidas' THEN 0.18
           WHEN 'Cuidado personal e higiene' THEN 0.25
           WHEN 'Hogar y limpieza' THEN 0.22
           WHEN 'Electronica y tecnologia' THEN 0.15
           WHEN 'Ropa y calzado basico' THEN 0.35
           ELSE 0.20
       END::DOUBLE AS margen_estimado_pct,
       round(precio_lista * margen_estimado_pct, 6) AS margen_estimado_valor,
       peso_kg, unid_medida, a.activo, fec_alta
FROM silver_articulos a LEFT JOIN silver_proveedores USING (id_proveedor)
