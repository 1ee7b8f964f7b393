SELECT id_trans, id_tienda, count(*) AS copies,
       round((count(*) - 1) * max(vr_venta_neto), 6) AS surplus_net,
       'DUPLICATED_TRANSACTION' AS error_type
FROM cleaned_sales
GROUP BY ALL HAVING count(*) > 1
