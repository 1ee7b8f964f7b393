WITH counts AS (
    SELECT *, count(*) FILTER (stock_fisico > 0) OVER shelf AS episode,
           lead(fec_snapshot) OVER shelf AS next_count
    FROM last_count_of_each_day
    WINDOW shelf AS (PARTITION BY art_id, id_tienda ORDER BY fec_snapshot)
)
SELECT art_id, id_tienda, min(fec_snapshot) AS inicio, max(fec_snapshot) AS ultimo_cero,
       last(next_count ORDER BY fec_snapshot) AS repuesto, count(*) AS conteos,
       coalesce(repuesto, ultimo_cero + 1) - inicio AS dias
FROM counts WHERE stock_fisico = 0
GROUP BY art_id, id_tienda, episode
