SELECT art_id, id_tienda, units / 14 AS promedio_consumo_14dias FROM recent_units
