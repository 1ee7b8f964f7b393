WITH lines AS (SELECT *, count(*) OVER (PARTITION BY art_id) AS held FROM ticket_lines)
SELECT a.art_id AS art_a, b.art_id AS art_b, count(*) AS tickets,
       a.held AS tickets_a, b.held AS tickets_b,
       tickets / a.held AS confianza_ab, tickets / b.held AS confianza_ba,
       tickets / a.held / (b.held / (SELECT max(ticket) FROM ticket_lines)) AS lift
FROM lines a JOIN lines b ON a.ticket = b.ticket AND a.art_id < b.art_id
GROUP BY a.art_id, b.art_id, a.held, b.held HAVING count(*) >= 3
