SELECT art_id, nullif(COLUMNS('cod_barra|desc_art|id_categ'), ''),
       id_proveedor, nullif(COLUMNS('precio_lista|peso_kg|unid_medida|activo|fec_alta'), '')
FROM mstr_articulos
