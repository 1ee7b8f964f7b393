WITH trimmed AS (
    SELECT id_tienda, metros_cuadrados,
           regexp_replace(
               nullif(COLUMNS(* EXCLUDE (id_tienda, metros_cuadrados)), ''),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM mstr_tiendas
), titled AS (
    SELECT * EXCLUDE (id_pais),
           array_to_string([
               upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(id_pais, '\pL+|\PL+')
           ], '') AS id_pais
    FROM trimmed
)
SELECT id_tienda, nom_tienda,
       CASE tipo_tienda
           WHEN 'hypermarket' THEN 'Hipermercado'
           WHEN 'supermarket' THEN 'Supermercado'
           WHEN 'convenience_store' THEN 'Tienda de conveniencia'
           WHEN 'ecommerce' THEN 'E-commerce'
           ELSE 'No clasificado'
       END AS tipo_tienda,
       id_ciudad, id_pais, metros_cuadrados,
       coalesce(lower(activo) NOT IN ('false', '0'), true) AS activo,
       try_cast(regexp_extract(fec_apertura, '^\d{4}-\d\d-\d\d$') AS DATE) AS fec_apertura,
       CASE WHEN id_pais = 'Colombia' THEN 'Bogotá DC'
            WHEN id_pais = 'Mexico' THEN 'CDMX DC'
            WHEN id_pais = 'Chile' THEN 'Santiago DC'
            WHEN id_pais IN ('Peru', 'Ecuador') THEN 'Andina DC'
            ELSE 'Zona no clasificada'
       END AS zona_distribucion_asignada
FROM titled
