SELECT id_tienda, nom_tienda, tipo_tienda, id_ciudad, id_pais, zona_distribucion_asignada,
       metros_cuadrados, activo, fec_apertura
FROM silver_tiendas
