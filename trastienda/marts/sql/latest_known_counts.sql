SELECT c.*, precio_lista, zona_distribucion_asignada
FROM last_count_of_each_day c
JOIN dim_productos USING (art_id)
JOIN dim_tiendas USING (id_tienda)
QUALIFY fec_snapshot = max(fec_snapshot) OVER (PARTITION BY c.art_id, c.id_tienda)
