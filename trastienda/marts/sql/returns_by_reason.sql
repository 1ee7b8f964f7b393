SELECT id_tienda, categoria_n1, motivo_desc, count(*) AS devoluciones,
       round(fsum(qty_devuelta), 6) AS unidades,
       round(fsum(if(estado_devolucion = 'approved', vr_reembolso, 0)), 6) AS reembolso_aprobado,
       count(*) / sum(count(*)) OVER (PARTITION BY id_tienda, categoria_n1) AS cuota_motivo,
       median(fec_devolucion - fec_trans) AS mediana_dias
FROM (SELECT DISTINCT * FROM fact_devoluciones)
LEFT JOIN (SELECT DISTINCT id_trans, fec_trans FROM fact_ventas) ON id_trans = id_trans_origen
GROUP BY id_tienda, categoria_n1, motivo_desc
