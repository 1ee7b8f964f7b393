WITH RECURSIVE held(articulos, ticket) AS (
    SELECT [art_id], ticket FROM ticket_lines
    UNION ALL
    SELECT list_append(articulos, art_id), ticket
    FROM held JOIN ticket_lines USING (ticket)
    WHERE art_id > articulos[-1]
    QUALIFY count(*) OVER (PARTITION BY articulos, art_id) >= 10
)
SELECT articulos, len(articulos)::INT AS n_articulos, count(*) AS tickets,
       count(*) / (SELECT max(ticket) FROM ticket_lines) AS soporte
FROM held WHERE len(articulos) > 1
GROUP BY articulos
