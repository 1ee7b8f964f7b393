SELECT id_miembro, sha256(id_miembro::VARCHAR) AS id_miembro_hash, * EXCLUDE (id_miembro)
FROM (
    SELECT * FROM silver_miembros WHERE id_miembro <> 0
    UNION ALL
    SELECT 0, NULL, 'No informado', 'No informado', 'No informado', 'No informado', true, NULL, 0
)
