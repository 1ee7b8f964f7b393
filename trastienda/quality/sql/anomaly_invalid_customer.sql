SELECT *, count(*) OVER (PARTITION BY id_miembro) AS sales_with_id, 'INVALID_CUSTOMER' AS error_type
FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda FROM trans_ventas)
WHERE id_miembro <> 0 AND id_miembro NOT IN (SELECT id_miembro FROM crm_miembros)
