WITH calendar AS (
    SELECT id_tienda, DATE '2024-06-01' + unnest(range(380))::INT AS fec_trans FROM mstr_tiendas
), days AS (
    SELECT id_tienda, fec_trans AS fecha, coalesce(round(fsum(vr_venta_neto), 6), 0) AS ventas_netas
    FROM calendar LEFT JOIN fact_ventas USING (id_tienda, fec_trans)
    GROUP BY ALL
)
SELECT *, round(sum(ventas_netas) OVER one_week, 6) / count(*) OVER one_week AS media_7d,
       round(sum(ventas_netas) OVER four_weeks, 6) / count(*) OVER four_weeks AS media_28d,
       round(sum(ventas_netas) OVER this_month, 6) AS acumulado_mes
FROM days
WINDOW one_week AS (PARTITION BY id_tienda ORDER BY fecha ROWS 6 PRECEDING),
       four_weeks AS (PARTITION BY id_tienda ORDER BY fecha ROWS 27 PRECEDING),
       this_month AS (PARTITION BY id_tienda, last_day(fecha) ORDER BY fecha)
