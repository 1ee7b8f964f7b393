SELECT id_pais, art_id, count(*) AS filas_aprox,
       sum(count(*)) OVER (PARTITION BY id_pais)::BIGINT AS filas_pais
FROM fact_ventas JOIN dim_tiendas USING (id_tienda)
WHERE id_pais IS NOT NULL
GROUP BY id_pais, art_id
QUALIFY row_number() OVER (PARTITION BY id_pais ORDER BY count(*) DESC, art_id) <= 20
