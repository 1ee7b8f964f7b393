WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place : place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingle
    FROM document_words
),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
meetings AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT m.doc_id, partner, 2 * shared = a.size + b.size AS is_copy
    FROM meetings m JOIN sizes a ON a.doc_id = m.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT links.partner, other FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, size AS n_shingles, component_id, count(partner) AS n_links,
       least(doc_id, min(partner) FILTER (is_copy)) AS representative_id
FROM sizes
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN links USING (doc_id)
GROUP BY doc_id, size, component_id
