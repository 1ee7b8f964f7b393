WITH shelves AS (
    SELECT art_id, zona_distribucion_asignada, id_tienda,
           round(stock_fisico - stock_reservado - stock_minimo_config, 6) AS spare,
           if(spare > 0, spare, round(-spare - stock_transito, 6)) AS units
    FROM latest_known_counts WHERE zona_distribucion_asignada <> 'Zona no clasificada'
), queues AS (
    SELECT *, sum(units) OVER (
        PARTITION BY art_id, zona_distribucion_asignada, spare > 0 ORDER BY units DESC, id_tienda
    ) AS reach
    FROM shelves WHERE units > 0
)
SELECT art_id, zona_distribucion_asignada,
       g.id_tienda AS tienda_origen, t.id_tienda AS tienda_destino,
       round(least(g.reach, t.reach) - greatest(g.reach - g.units, t.reach - t.units), 6) AS unidades
FROM queues g JOIN queues t USING (art_id, zona_distribucion_asignada)
WHERE g.spare > 0 AND t.spare <= 0 AND unidades > 0
