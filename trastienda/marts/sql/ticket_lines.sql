SELECT DISTINCT dense_rank() OVER (ORDER BY id_miembro, id_tienda, fec_trans, hra_trans) AS ticket,
       art_id
FROM fact_ventas
WHERE id_miembro <> 0 AND qty_vendida > 0 AND fec_trans IS NOT NULL AND hra_trans IS NOT NULL
