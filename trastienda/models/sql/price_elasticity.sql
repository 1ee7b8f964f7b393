WITH centred AS (
    SELECT art_id, precio_unitario_venta AS price,
           ln(precio_unitario_venta) - avg(ln(precio_unitario_venta)) OVER article AS x,
           ln(qty_vendida) - avg(ln(qty_vendida)) OVER article AS y
    FROM (SELECT DISTINCT * FROM fact_ventas WHERE qty_vendida > 0 AND precio_unitario_venta > 0)
    WINDOW article AS (PARTITION BY art_id)
)
SELECT categoria_n1, count(*) AS ventas, count(DISTINCT art_id) AS articulos,
       if(count(DISTINCT (art_id, price)) > articulos, sum(x * y) / sum(x * x), NULL) AS elasticidad
FROM centred JOIN dim_productos USING (art_id)
WHERE categoria_n1 IS NOT NULL
GROUP BY categoria_n1
