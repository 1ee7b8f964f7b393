WITH lots AS (
    SELECT c.*, id_recepcion, fec_recepcion, qty_recibida
    FROM latest_known_counts c JOIN cleaned_receipts USING (art_id, id_tienda)
    WHERE qty_recibida > 0 AND fec_recepcion <= fec_snapshot
    UNION ALL BY NAME SELECT * FROM latest_known_counts
), filled AS (
    SELECT *, least(qty_recibida, round(stock_fisico - coalesce(sum(qty_recibida) OVER (
        PARTITION BY art_id, id_tienda ORDER BY fec_recepcion DESC NULLS LAST, id_recepcion DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0), 6)) AS unidades
    FROM lots
)
SELECT art_id, id_tienda, fec_snapshot, id_recepcion, fec_recepcion,
       fec_snapshot - fec_recepcion AS edad_dias, unidades, unidades * precio_lista AS valor_lista
FROM filled WHERE unidades > 0
