WITH counted AS (
    SELECT ingestion_timestamp, count(*) AS evaluated, [
        ('unique:id_trans', 1.00, count(*) - count(DISTINCT id_trans), []::VARCHAR[]),
        ('not_null:fec_trans', 1.00, count(*) - count(fec_trans), []),
        ('not_null:id_miembro', 0.95, count(*) - count(id_miembro), []),
        ('between:qty_vendida', 0.95, count(*) FILTER (qty_vendida < 1), []),
        ('in_set:canal_venta', 1.00, count(*) FILTER (allowed IS NOT TRUE),
         coalesce(list_sort(list(DISTINCT canal_venta) FILTER (NOT allowed))[:5], []))
    ] AS outcomes
    FROM (SELECT *, canal_venta IN ('physical_store', 'marketplace', 'ecommerce') AS allowed
          FROM cleaned_loads)
    GROUP BY ingestion_timestamp
)
SELECT ingestion_timestamp, o[1] AS expectation, evaluated, o[3] AS unexpected_count,
       1 - o[3] / evaluated AS success_ratio, evaluated - o[3] >= o[2] * evaluated AS success,
       o[4] AS sample_values
FROM (SELECT *, unnest(outcomes) AS o FROM counted)
