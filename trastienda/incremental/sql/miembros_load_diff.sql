WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY ingestion_timestamp) AS n FROM member_sightings
), compared AS (
    SELECT id_miembro, n,
           CASE WHEN old.ingestion_timestamp IS NULL THEN 'insert'
                WHEN new.ingestion_timestamp IS NULL THEN 'delete'
                ELSE 'update'
           END AS change_type,
           list_where(['activo', 'canal_pref', 'id_ciudad', 'rango_edad'], [
               old.activo IS DISTINCT FROM new.activo,
               old.canal_pref IS DISTINCT FROM new.canal_pref,
               old.id_ciudad IS DISTINCT FROM new.id_ciudad,
               old.rango_edad IS DISTINCT FROM new.rango_edad
           ]) AS differing
    FROM numbered new
    FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM numbered) old USING (id_miembro, n)
)
SELECT id_miembro, ingestion_timestamp, change_type,
       if(change_type = 'update', differing, []) AS changed_columns
FROM compared JOIN (SELECT DISTINCT n, ingestion_timestamp FROM numbered) USING (n)
WHERE change_type <> 'update' OR differing <> []
