WITH refunds AS (
    SELECT id_trans_origen AS id_trans, fsum(vr_reembolso) AS refund
    FROM (SELECT DISTINCT * FROM silver_devoluciones WHERE estado_devolucion = 'approved')
    GROUP BY ALL
)
SELECT date_trunc('month', fec_trans)::DATE AS mes, id_tienda, canal_venta,
       round(fsum(vr_venta_neto), 6) AS ventas_netas,
       coalesce(round(fsum(refund), 6), 0) AS reembolsos, count(refund) AS ventas_devueltas,
       round(ventas_netas - reembolsos, 6) AS ingreso_neto
FROM (SELECT DISTINCT * FROM fact_ventas) LEFT JOIN refunds USING (id_trans)
WHERE fec_trans IS NOT NULL
GROUP BY mes, id_tienda, canal_venta
