WITH RECURSIVE links AS (
    SELECT unnest([art_a, art_b]) AS art_id, unnest([art_b, art_a]) AS other
    FROM basket_pairs WHERE 50 * tickets >= greatest(tickets_a, tickets_b)
), reached(art_id, origin) AS (
    SELECT art_id, art_id FROM mstr_articulos
    UNION
    SELECT other, origin FROM reached JOIN links USING (art_id) WHERE origin < other
)
SELECT art_id, min(origin) AS grupo, count(*) OVER (PARTITION BY min(origin)) AS n_articulos,
       (SELECT count(*) FROM links WHERE links.art_id = reached.art_id) AS enlaces
FROM reached GROUP BY art_id
