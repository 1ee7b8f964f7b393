WITH groups AS (
    SELECT coalesce(segmento_valor, 'Sin compras recientes') AS segmento_valor,
           rango_edad, genero, canal_pref, count(*) AS clientes,
           coalesce(round(fsum(valor_monetario_90d), 6), 0) AS valor_monetario_90d,
           sum(recencia_dias) / count(recencia_dias) AS recencia_media,
           sum(antiguedad_dias) / count(antiguedad_dias) AS antiguedad_media
    FROM dim_clientes LEFT JOIN fact_rfm_clientes USING (id_miembro)
    WHERE id_miembro <> 0
    GROUP BY ALL
)
SELECT *, clientes / sum(clientes) OVER (PARTITION BY segmento_valor) AS cuota_segmento FROM groups
