WITH deliveries AS (
    SELECT id_proveedor, fec_recepcion - fec_pedido AS took
    FROM cleaned_receipts JOIN mstr_articulos USING (art_id)
    WHERE qty_recibida > 0 AND took >= 0
)
SELECT id_proveedor, tiempo_repo_dias, count(took) AS entregas, avg(took) AS plazo_medio,
       list(took ORDER BY took)[(9 * count(took) + 9) // 10] AS plazo_p90,
       if(tiempo_repo_dias > 0, avg((took <= tiempo_repo_dias)::INT), NULL) AS cuota_a_tiempo
FROM silver_proveedores LEFT JOIN deliveries USING (id_proveedor)
GROUP BY id_proveedor, tiempo_repo_dias
