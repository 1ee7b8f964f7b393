WITH latest AS (
    SELECT * FROM cleaned_loads
    QUALIFY row_number() OVER (PARTITION BY id_trans ORDER BY ingestion_timestamp DESC) = 1
)
SELECT fec_trans, id_pais, canal_venta, categoria_n1,
       round(fsum(vr_venta_neto), 6) AS ventas_netas,
       round(fsum(qty_vendida), 6) AS unidades_vendidas,
       count(*) AS transacciones, ventas_netas / transacciones AS ticket_promedio
FROM latest JOIN dim_tiendas USING (id_tienda) JOIN dim_productos USING (art_id)
WHERE COLUMNS('fec_trans|id_pais|canal_venta|categoria_n1') IS NOT NULL
GROUP BY fec_trans, id_pais, canal_venta, categoria_n1
