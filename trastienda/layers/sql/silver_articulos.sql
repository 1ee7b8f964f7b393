WITH trimmed AS (
    SELECT art_id, id_proveedor,
           regexp_replace(
               nullif(COLUMNS(* EXCLUDE (art_id, id_proveedor)), ''),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM mstr_articulos
)
SELECT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor,
       coalesce(try_cast(regexp_extract(
           COLUMNS('precio_lista|peso_kg'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
       ) AS DOUBLE), 0),
       unid_medida,
       coalesce(lower(activo) NOT IN ('false', '0'), true) AS activo,
       try_cast(regexp_extract(fec_alta, '^\d{4}-\d\d-\d\d$') AS DATE) AS fec_alta
FROM trimmed
