WITH articles AS (
    SELECT art_id, round(100 * coalesce(sum(vr_venta_neto::DECIMAL(30, 6)), 0))::BIGINT AS cents
    FROM mstr_articulos LEFT JOIN fact_ventas USING (art_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS ranking, sum(cents) OVER best_first AS so_far,
           sum(cents) OVER () AS total
    FROM articles
    WINDOW best_first AS (ORDER BY cents DESC, art_id)
)
SELECT art_id, cents / 100 AS ventas_netas, ranking,
       if(total = 0, 0, so_far / total) AS cuota_acumulada,
       CASE WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
            WHEN 100 * (so_far - cents) < 95 * total THEN 'B'
            ELSE 'C'
       END AS clase
FROM ranked
