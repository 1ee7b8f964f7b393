SELECT date_trunc('month', fec_trans)::DATE AS mes,
       CASE WHEN p.art_id IS NULL THEN 'unknown_article'
            WHEN t.id_tienda IS NULL THEN 'unknown_store'
            WHEN fec_trans IS NULL THEN 'no_date'
            WHEN id_pais IS NULL THEN 'no_country'
            WHEN canal_venta IS NULL THEN 'no_channel'
            WHEN categoria_n1 IS NULL THEN 'no_category'
            ELSE 'in_kpi'
       END AS outcome,
       count(*) AS row_count, round(fsum(vr_venta_neto), 6) AS ventas_netas
FROM silver_ventas s
LEFT JOIN dim_productos p ON p.art_id = s.art_id
LEFT JOIN dim_tiendas t ON t.id_tienda = s.id_tienda
GROUP BY ALL
