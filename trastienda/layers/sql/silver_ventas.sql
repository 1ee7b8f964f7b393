SELECT s.* REPLACE (coalesce(m.id_miembro, 0) AS id_miembro)
FROM cleaned_sales s LEFT JOIN crm_miembros m ON m.id_miembro = s.id_miembro
