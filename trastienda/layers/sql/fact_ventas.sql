SELECT * EXCLUDE (tipo_pago, canal_venta), tipo_pago, canal_venta
FROM silver_ventas
WHERE art_id IN (SELECT art_id FROM mstr_articulos)
  AND id_tienda IN (SELECT id_tienda FROM mstr_tiendas)
