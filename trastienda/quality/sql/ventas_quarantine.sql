SELECT id_trans, copy_no,
       CASE WHEN copy_no > 1 THEN 'DUPLICATED_TRANSACTION'
            WHEN id_trans IN (SELECT id_trans FROM anomaly_date_range) THEN 'OUT_OF_RANGE_DATE'
            WHEN id_trans IN (SELECT id_trans FROM anomaly_negative_net) THEN 'NEGATIVE_NET_SALE'
            WHEN (art_id IN (SELECT art_id FROM mstr_articulos)) IS NOT TRUE THEN 'UNKNOWN_ARTICLE'
            WHEN (id_tienda IN (SELECT id_tienda FROM mstr_tiendas)) IS NOT TRUE
                THEN 'UNKNOWN_STORE'
            WHEN id_trans IN (SELECT id_trans FROM anomaly_invalid_customer) THEN 'INVALID_CUSTOMER'
            ELSE 'OK'
       END AS outcome,
       copy_no = 1 AND id_trans IN (
           SELECT id_trans FROM fact_ventas
           EXCEPT SELECT id_trans FROM anomaly_date_range
           EXCEPT SELECT id_trans FROM anomaly_negative_net
       ) AS accepted
FROM (SELECT *, row_number() OVER (PARTITION BY id_trans)::INT AS copy_no FROM trans_ventas)
