SELECT zona_distribucion_asignada, categoria_n1, count(*) AS posiciones,
       count(*) FILTER (alerta_quiebre) AS alertas,
       count(*) FILTER (alerta_quiebre AND stock_fisico = 0) AS agotadas,
       fsum(if(alerta_quiebre, promedio_consumo_14dias * precio_lista, 0)) AS venta_diaria_en_riesgo
FROM stream_stock_position
JOIN dim_tiendas USING (id_tienda)
JOIN dim_productos USING (art_id)
LEFT JOIN consumption_14d USING (art_id, id_tienda)
GROUP BY ALL
