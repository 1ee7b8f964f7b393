WITH articles AS (
    SELECT categoria_n1, art_id, desc_art, round(fsum(vr_venta_neto), 6) AS ventas_netas,
           round(fsum(qty_vendida), 6) AS unidades_vendidas,
           count(DISTINCT id_trans) AS transacciones
    FROM fact_ventas JOIN dim_productos USING (art_id)
    WHERE categoria_n1 IS NOT NULL AND desc_art IS NOT NULL
    GROUP BY ALL
)
SELECT categoria_n1,
       row_number() OVER (
           PARTITION BY categoria_n1 ORDER BY round(ventas_netas::DECIMAL(38, 6), 2) DESC, art_id
       )::INT AS ranking_categoria,
       * EXCLUDE (categoria_n1)
FROM articles
QUALIFY ranking_categoria <= 10
