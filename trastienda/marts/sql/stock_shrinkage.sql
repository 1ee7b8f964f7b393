WITH spans AS (
    SELECT art_id, id_tienda, lag(fec_snapshot) OVER shelf AS desde, fec_snapshot AS hasta,
           lag(stock_fisico) OVER shelf AS stock_inicial, stock_fisico AS stock_final
    FROM last_count_of_each_day
    WINDOW shelf AS (PARTITION BY art_id, id_tienda ORDER BY fec_snapshot)
    QUALIFY desde IS NOT NULL
), moves(kind, id, article, store, moved_on, units) AS (
    SELECT 'in', id_recepcion, art_id, id_tienda, fec_recepcion, qty_recibida FROM cleaned_receipts
    UNION SELECT 'out', id_trans, art_id, id_tienda, fec_trans, qty_vendida FROM cleaned_sales
    UNION SELECT 'back', id_devolucion, art_id, id_tienda, fec_devolucion, qty_devuelta
    FROM silver_devoluciones WHERE estado_devolucion = 'approved'
), balances AS (
    SELECT art_id, id_tienda, desde, hasta, stock_inicial,
           round(fsum(if(kind = 'in', units, 0)), 6) AS recibidas,
           round(fsum(if(kind = 'back', units, 0)), 6) AS devueltas,
           round(fsum(if(kind = 'out', units, 0)), 6) AS vendidas, stock_final
    FROM spans LEFT JOIN moves
      ON article = art_id AND store = id_tienda AND moved_on > desde AND moved_on <= hasta
    GROUP BY ALL
)
SELECT *, round(stock_inicial + recibidas + devueltas - vendidas - stock_final, 6) AS merma
FROM balances
