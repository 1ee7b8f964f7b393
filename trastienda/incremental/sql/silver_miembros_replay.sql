WITH typed AS (
    SELECT * FROM member_sightings
    WHERE ingestion_timestamp <= '2025-03-15'
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER ()
), aged AS (
    SELECT *, coalesce(
        midpoint,
        if(canal_pref IS NULL, NULL, median(midpoint) OVER (PARTITION BY canal_pref)),
        median(midpoint) OVER ()
    ) AS age, max(fec_ultima_compra) OVER () - fec_registro AS days
    FROM (
        SELECT *, CASE rango_edad
            WHEN '18-25' THEN 21.5 WHEN '26-35' THEN 30.5 WHEN '36-45' THEN 40.5
            WHEN '46-60' THEN 53 WHEN '+60' THEN 65
        END::DOUBLE AS midpoint
        FROM typed
    )
)
SELECT id_miembro, fec_registro, id_ciudad, genero,
       CASE WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
            WHEN age <= 60 THEN '46-60' WHEN age > 60 THEN '+60' ELSE 'No informado'
       END AS rango_edad,
       canal_pref, activo, fec_ultima_compra, if(days < 0, 0, days) AS antiguedad_dias,
       ingestion_timestamp
FROM aged
