WITH cutoffs AS (
    SELECT k, last_day(DATE '2024-08-01' + to_months(k::INT)) AS corte FROM range(10) months(k)
), measured AS (
    SELECT k, id_miembro, max(fec_trans) AS latest, count(DISTINCT id_trans) AS frequency,
           round(sum(vr_venta_neto::DECIMAL(30, 6)), 2) AS spend
    FROM fact_ventas JOIN cutoffs ON fec_trans BETWEEN corte - 90 AND corte
    WHERE id_miembro <> 0
    GROUP BY ALL
), ranked AS (
    SELECT k, id_miembro, count(*) OVER (PARTITION BY k) AS n, [
        row_number() OVER (PARTITION BY k ORDER BY latest, id_miembro),
        row_number() OVER (PARTITION BY k ORDER BY frequency, id_miembro),
        row_number() OVER (PARTITION BY k ORDER BY spend, id_miembro)
    ] AS ranks
    FROM measured
), states AS (
    SELECT k, id_miembro,
           if(n > 1 AND list_sum([ceil(5 * (r - 1) / (n - 1)) FOR r IN ranks]) >= 14,
              'Champions', 'Segmento regular') AS segment
    FROM ranked
)
SELECT corte, coalesce(old.segment, 'Sin compras recientes') AS segmento_anterior,
       coalesce(new.segment, 'Sin compras recientes') AS segmento_actual, count(*) AS clientes
FROM states new
FULL JOIN (SELECT * REPLACE (k + 1 AS k) FROM states) old USING (k, id_miembro)
JOIN cutoffs USING (k)
WHERE k > 0
GROUP BY ALL
