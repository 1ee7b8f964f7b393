WITH moments AS (
    SELECT user_id, ts, bool_or(event_type = 'purchase') AS purchased,
           ts > lag(ts, 1, '-infinity') OVER (PARTITION BY user_id ORDER BY ts) + to_minutes(30)
               AS opens
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts
), sessions AS (
    SELECT user_id, n, min(ts)::DATE AS fecha, bool_or(purchased) AS purchased
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM moments)
    GROUP BY ALL
)
SELECT fecha, count(*) AS sesiones, count(DISTINCT user_id) AS usuarios,
       count(*) FILTER (purchased) AS sesiones_con_compra,
       sesiones_con_compra / sesiones AS tasa_conversion
FROM sessions GROUP BY fecha
