WITH levels AS (
    SELECT (3 - bit_count(grouping(categoria_n1, categoria_n2, categoria_n3)))::INT AS nivel,
           categoria_n1, categoria_n2, categoria_n3,
           round(fsum(vr_venta_neto), 6) AS ventas_netas,
           round(fsum(descuento_aplicado), 6) AS descuento_total,
           round(fsum(vr_venta_neto * margen_estimado_pct), 6) AS margen_estimado,
           count(DISTINCT art_id) AS articulos
    FROM fact_ventas JOIN dim_productos USING (art_id)
    GROUP BY ROLLUP (categoria_n1, categoria_n2, categoria_n3) HAVING count(*) > 0
), tree AS (
    SELECT *, [categoria_n1, categoria_n2, categoria_n3][:nivel] AS path FROM levels
)
SELECT child.* EXCLUDE (path),
       CASE WHEN child.nivel = 0 THEN 1
            WHEN parent.ventas_netas = 0 THEN 0
            ELSE child.ventas_netas / parent.ventas_netas
       END AS participacion
FROM tree child
LEFT JOIN tree parent
  ON parent.nivel = child.nivel - 1 AND parent.path IS NOT DISTINCT FROM child.path[:-2]
