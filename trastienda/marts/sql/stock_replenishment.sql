WITH shelves AS (
    SELECT *, round(stock_fisico + stock_transito - stock_reservado, 6) AS disponible,
           round(greatest(units, 0) * greatest(tiempo_repo_dias, 0), 6) AS demand_times_14
    FROM last_count_of_each_day
    JOIN dim_productos USING (art_id)
    JOIN dim_tiendas USING (id_tienda)
    LEFT JOIN recent_units USING (art_id, id_tienda)
    QUALIFY fec_snapshot = max(fec_snapshot) OVER (PARTITION BY art_id, id_tienda)
)
SELECT art_id, id_tienda, id_proveedor, fec_snapshot, disponible,
       demand_times_14 / 14 AS demanda_plazo,
       round(stock_maximo_config - disponible, 6) AS cantidad_pedido
FROM shelves
WHERE round(14 * (disponible - stock_minimo_config), 6) < demand_times_14 AND cantidad_pedido > 0
