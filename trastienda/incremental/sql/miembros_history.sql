WITH periods AS (
    SELECT *, lead(ingestion_timestamp) OVER (
        PARTITION BY id_miembro ORDER BY ingestion_timestamp
    ) AS valid_to
    FROM miembros_load_diff
)
SELECT id_miembro,
       row_number() OVER (PARTITION BY id_miembro ORDER BY ingestion_timestamp)::INT AS version,
       id_ciudad, rango_edad, canal_pref, activo,
       ingestion_timestamp AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods JOIN member_sightings USING (id_miembro, ingestion_timestamp)
