SELECT id_tienda, fec_trans + to_hours(hra_trans[:2]::INT) AS hora, count(*) AS transacciones,
       round(fsum(qty_vendida), 6) AS unidades_vendidas,
       round(fsum(vr_venta_neto), 6) AS ventas_netas
FROM (SELECT DISTINCT * FROM fact_ventas)
WHERE regexp_full_match(hra_trans, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND fec_trans IS NOT NULL
GROUP BY ALL
