-- The expectation suite without its free text.
WITH counted(table_name, counts, tolerated) AS (
    SELECT 'fact_ventas', MAP {
        'not_be_null:id_trans': count(*) - count(id_trans),
        'be_unique:id_trans': count(*) - count(DISTINCT id_trans),
        'not_be_null:fec_trans': count(*) - count(fec_trans),
        'be_between:vr_venta_neto:0:None': count(*) FILTER (vr_venta_neto < 0),
        'be_in_set:canal_venta': count(*)
            - count(*) FILTER (canal_venta IN ('physical_store', 'marketplace', 'ecommerce'))
    }, 0 FROM fact_ventas
    UNION ALL
    SELECT 'fact_inventario', MAP {
        'not_be_null:id_snapshot': count(*) - count(id_snapshot),
        'be_between:stock_fisico:0:None': count(*) FILTER (stock_fisico < 0)
    }, 0 FROM fact_inventario
    UNION ALL
    SELECT 'fact_inventario', MAP {
        'be_between:cobertura_dias:0:None': count(*) FILTER (cobertura_dias < 0)
    }, 0.05 * count(cobertura_dias) FROM fact_inventario
    UNION ALL
    SELECT 'fact_devoluciones', MAP {
        'not_be_null:id_devolucion': count(*) - count(id_devolucion),
        'be_between:qty_devuelta:1:None': count(*) FILTER (qty_devuelta < 1),
        'be_between:tasa_devolucion_articulo:0:1':
            count(*) FILTER (tasa_devolucion_articulo NOT BETWEEN 0 AND 1)
    }, 0 FROM fact_devoluciones
    UNION ALL
    SELECT 'dim_clientes', MAP {
        'not_be_null:id_miembro': count(*) - count(id_miembro),
        'not_be_null:id_miembro_hash': count(*) - count(id_miembro_hash),
        'be_in_set:genero': count(*) - count(*) FILTER (genero IN ('M', 'F', 'No informado'))
    }, 0 FROM dim_clientes
)
SELECT table_name, 'expect_column_values_to_' || entry.key AS expectation,
       entry.value <= tolerated AS success, entry.value AS unexpected_count
FROM (SELECT *, unnest(map_entries(counts)) AS entry FROM counted)
