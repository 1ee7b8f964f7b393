SELECT art_id, id_tienda, round(fsum(qty_vendida), 6) AS units
FROM fact_ventas
WHERE fec_trans > (SELECT max(fec_trans) - 14 FROM fact_ventas)
GROUP BY ALL
