WITH cutoffs AS (
    SELECT last_day(DATE '2024-06-01' + to_months(k::INT)) AS corte FROM range(12) months(k)
), held AS (
    SELECT corte, art_id, id_tienda, arg_max(stock_fisico, fec_snapshot) AS stock
    FROM last_count_of_each_day JOIN cutoffs ON fec_snapshot <= corte
    GROUP BY ALL
)
SELECT corte, id_tienda, categoria_n1, count(*) AS articulos,
       count(*) FILTER (stock = 0) AS agotados, round(fsum(stock), 6) AS unidades,
       round(fsum(stock * precio_lista), 6) AS valor_lista
FROM held JOIN dim_productos USING (art_id) JOIN dim_tiendas USING (id_tienda)
GROUP BY ALL
