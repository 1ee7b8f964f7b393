SELECT id_trans, raw_date, fec_trans,
       CASE WHEN regexp_full_match(coalesce(raw_date, ''), '[\s\pZ]*') THEN 'missing'
            WHEN fec_trans IS NULL THEN 'unreadable'
            WHEN fec_trans < '2024-06-01' THEN 'too_early'
            ELSE 'too_late'
       END AS reason,
       'OUT_OF_RANGE_DATE' AS error_type
FROM (SELECT DISTINCT id_trans, fec_trans AS raw_date FROM trans_ventas)
JOIN (SELECT DISTINCT id_trans, fec_trans FROM cleaned_sales) USING (id_trans)
WHERE (fec_trans BETWEEN '2024-06-01' AND '2025-06-15') IS NOT TRUE
