WITH days AS (
    SELECT fec_trans, id_pais, canal_venta, categoria_n1,
           round(fsum(vr_venta_neto), 6) AS ventas_netas,
           round(fsum(qty_vendida), 6) AS unidades_vendidas,
           count(DISTINCT id_trans) AS transacciones,
           round(fsum(descuento_aplicado), 6) AS descuento_total,
           round(fsum(venta_bruta), 6) AS venta_bruta
    FROM ventas_upsert JOIN dim_tiendas USING (id_tienda) JOIN dim_productos USING (art_id)
    WHERE COLUMNS('fec_trans|id_pais|canal_venta|categoria_n1') IS NOT NULL
    GROUP BY ALL
), week_later AS (
    SELECT fec_trans + 7 AS fec_trans, id_pais, canal_venta, categoria_n1, ventas_netas AS earlier
    FROM days
)
SELECT days.*, ventas_netas / transacciones AS ticket_promedio,
       if(venta_bruta > 0, descuento_total / venta_bruta, 0) AS tasa_descuento_promedio,
       coalesce(earlier, 0) AS ventas_netas_semana_anterior,
       if(earlier > 0, round(ventas_netas - earlier, 6) / earlier, 0)
           AS variacion_vs_semana_anterior
FROM days LEFT JOIN week_later USING (fec_trans, id_pais, canal_venta, categoria_n1)
