SELECT s.* REPLACE (coalesce(m.id_miembro, 0) AS id_miembro)
FROM (SELECT * FROM cleaned_sales UNION ALL BY NAME SELECT * FROM cleaned_loads) s
LEFT JOIN crm_miembros m ON m.id_miembro = s.id_miembro
QUALIFY row_number() OVER (PARTITION BY id_trans ORDER BY ingestion_timestamp DESC NULLS LAST) = 1
