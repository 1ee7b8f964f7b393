SELECT * EXCLUDE (ingestion_timestamp),
       min(ingestion_timestamp) OVER (PARTITION BY id_miembro) AS first_seen,
       ingestion_timestamp AS last_seen,
       ingestion_timestamp < max(ingestion_timestamp) OVER () AS deleted
FROM member_sightings
QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY id_miembro)
