WITH consumed AS (
    SELECT id_snapshot, c.art_id, c.id_tienda, fec_snapshot, stock_fisico,
           coalesce(round(fsum(qty_vendida), 6), 0) AS units
    FROM (SELECT DISTINCT * FROM silver_stock) c
    LEFT JOIN fact_ventas s
      ON s.art_id = c.art_id AND s.id_tienda = c.id_tienda
     AND fec_trans > fec_snapshot - 14 AND fec_trans <= fec_snapshot
    GROUP BY ALL
)
SELECT * EXCLUDE (units), units / 14 AS promedio_consumo_14dias,
       CASE WHEN units > 0 THEN stock_fisico * 14 / units ELSE 'inf'::DOUBLE END AS cobertura_dias,
       2 * stock_fisico < units AS alerta_quiebre
FROM consumed
