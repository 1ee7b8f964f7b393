WITH days AS (
    SELECT art_id, id_tienda, fec_trans, round(fsum(qty_vendida), 6) AS size,
           fec_trans - lag(fec_trans, 1, DATE '2024-05-31')
               OVER (PARTITION BY art_id, id_tienda ORDER BY fec_trans) AS gap
    FROM (SELECT DISTINCT * FROM fact_ventas)
    WHERE fec_trans BETWEEN '2024-06-01' AND '2025-06-15'
    GROUP BY art_id, id_tienda, fec_trans HAVING size > 0
)
SELECT art_id, id_tienda, count(*) AS dias_con_demanda,
       list_reduce(list(size ORDER BY fec_trans), lambda s, x: 0.9 * s + 0.1 * x) AS cantidad,
       list_reduce(list(gap::DOUBLE ORDER BY fec_trans), lambda s, x: 0.9 * s + 0.1 * x)
           AS intervalo,
       cantidad / intervalo AS demanda_diaria
FROM days GROUP BY art_id, id_tienda
