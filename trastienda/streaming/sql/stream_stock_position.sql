SELECT art_id, id_tienda, id_snapshot, fec_snapshot, stock_fisico, cobertura_dias, alerta_quiebre
FROM fact_inventario
WHERE COLUMNS('art_id|id_tienda|fec_snapshot') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY art_id, id_tienda ORDER BY fec_snapshot DESC, id_snapshot DESC
) = 1
