-- Each member of each extract once, typed but with nothing imputed.
WITH trimmed AS (
    SELECT DISTINCT id_miembro, ingestion_timestamp,
           regexp_replace(
               nullif(COLUMNS(* EXCLUDE (id_miembro, ingestion_timestamp)), ''),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM bronze_miembros
)
SELECT id_miembro,
       try_cast(regexp_extract(fec_registro, '^\d{4}-\d\d-\d\d$') AS DATE) AS fec_registro,
       id_ciudad,
       CASE WHEN upper(genero) IN ('M', 'F') THEN upper(genero) ELSE 'No informado' END AS genero,
       rango_edad, canal_pref,
       coalesce(lower(activo) NOT IN ('false', '0'), true) AS activo,
       try_cast(regexp_extract(fec_ultima_compra, '^\d{4}-\d\d-\d\d$') AS DATE)
           AS fec_ultima_compra,
       ingestion_timestamp
FROM trimmed
