WITH bought AS (
    SELECT *, date_trunc('month', min(fec_trans) OVER (PARTITION BY id_miembro))::DATE AS cohorte
    FROM fact_ventas
    WHERE id_miembro <> 0 AND fec_trans BETWEEN '2024-06-01' AND '2025-06-15'
), cohorts AS (
    SELECT cohorte, count(DISTINCT id_miembro) AS clientes_cohorte FROM bought GROUP BY ALL
)
SELECT cohorte, date_diff('month', cohorte, fec_trans)::INT AS meses,
       count(DISTINCT id_miembro) AS clientes, clientes_cohorte,
       clientes / clientes_cohorte AS retencion, round(fsum(vr_venta_neto), 6) AS ventas_netas
FROM bought JOIN cohorts USING (cohorte)
GROUP BY cohorte, meses, clientes_cohorte
