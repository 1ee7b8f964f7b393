WITH bought AS (
    SELECT *, max(fec_trans) OVER () AS today FROM fact_ventas WHERE id_miembro <> 0
), measured AS (
    SELECT id_miembro, max(fec_trans) AS ultima_transaccion,
           min(today - fec_trans) AS recencia_dias,
           count(DISTINCT id_trans) AS frecuencia_90d,
           round(fsum(vr_venta_neto), 6) AS valor_monetario_90d
    FROM bought WHERE fec_trans >= today - 90 GROUP BY ALL
), ranked AS (
    SELECT *, count(*) OVER () AS n, [
        row_number() OVER (ORDER BY recencia_dias DESC, id_miembro),
        row_number() OVER (ORDER BY frecuencia_90d, id_miembro),
        row_number() OVER (ORDER BY round(valor_monetario_90d::DECIMAL(38, 6), 2), id_miembro)
    ] AS ranks
    FROM measured
), scored AS (
    SELECT *, [if(n = 1, 3, greatest(1, ceil(5 * (r - 1) / (n - 1))))::INT FOR r IN ranks] AS s
    FROM ranked
)
SELECT * EXCLUDE (n, ranks, s), s[1] AS r_score, s[2] AS f_score, s[3] AS m_score,
       format('R{}-F{}-M{}', s[1], s[2], s[3]) AS segmento_rfm,
       if(list_sum(s) >= 14, 'Champions', 'Segmento regular') AS segmento_valor
FROM scored
