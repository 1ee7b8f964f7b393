SELECT s.*,
       coalesce(units / 14, 0) AS promedio_consumo_14dias,
       CASE WHEN units > 0 THEN stock_fisico * 14 / units ELSE 'inf'::DOUBLE END AS cobertura_dias,
       round(stock_fisico - stock_minimo_config, 6) AS diferencia_stock_minimo,
       coalesce(2 * stock_fisico < units, false) AS alerta_quiebre
FROM silver_stock s LEFT JOIN recent_units USING (art_id, id_tienda)
