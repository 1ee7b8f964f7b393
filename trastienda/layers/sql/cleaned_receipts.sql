WITH trimmed AS (
    SELECT DISTINCT id_recepcion, art_id, id_tienda,
           regexp_replace(COLUMNS('fec_|qty_'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM inv_recepciones
)
SELECT id_recepcion, art_id, id_tienda,
       try_cast(regexp_extract(COLUMNS('fec_'), '^\d{4}-\d\d-\d\d$') AS DATE),
       coalesce(try_cast(regexp_extract(
           qty_recibida, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
       ) AS DOUBLE), 0) AS qty_recibida
FROM trimmed
