SELECT id_devolucion, id_trans_origen, r.art_id, r.id_tienda, fec_devolucion, qty_devuelta,
       motivo_cod, motivo_desc, canal_devolucion, estado_devolucion, vr_reembolso,
       precio_unitario_venta, vr_venta_neto, canal_venta,
       categoria_n1, categoria_n2, categoria_n3, tasa_devolucion_articulo
FROM silver_devoluciones r
LEFT JOIN fact_ventas ON id_trans = id_trans_origen
LEFT JOIN dim_productos p ON p.art_id = r.art_id
LEFT JOIN return_rate t ON t.art_id = r.art_id
