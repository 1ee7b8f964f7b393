SELECT r.*, id_trans IS NOT NULL AS matched, fec_trans, precio_unitario_venta,
       fec_devolucion - fec_trans AS dias_desde_venta
FROM (SELECT DISTINCT id_devolucion, id_trans_origen, fec_devolucion FROM silver_devoluciones) r
LEFT JOIN (SELECT DISTINCT * FROM cleaned_sales)
  ON id_trans = id_trans_origen AND fec_devolucion BETWEEN fec_trans AND fec_trans + 30
