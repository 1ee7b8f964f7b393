SELECT * FROM silver_stock
WHERE COLUMNS('art_id|id_tienda|fec_snapshot') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY art_id, id_tienda, fec_snapshot ORDER BY id_snapshot DESC
) = 1
