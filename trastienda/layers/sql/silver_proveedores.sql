WITH trimmed AS (
    SELECT id_proveedor,
           regexp_replace(
               nullif(COLUMNS(* EXCLUDE (id_proveedor)), ''),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM mstr_proveedores
)
SELECT id_proveedor, razon_social,
       array_to_string([
           upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(pais_origen, '\pL+|\PL+')
       ], '') AS pais_origen,
       coalesce(try_cast(regexp_extract(
           COLUMNS('tiempo_|calificacion_'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
       ) AS DOUBLE), 0),
       coalesce(lower(activo) NOT IN ('false', '0'), true) AS activo
FROM trimmed
