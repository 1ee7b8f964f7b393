SELECT date_trunc('month', fec_trans)::DATE AS mes, id_pais, canal_venta,
       round(fsum(vr_venta_neto), 6) AS ventas_netas,
       round(fsum(if(tipo_pago = 'cash', vr_venta_neto, 0)), 6) AS cash,
       round(fsum(if(tipo_pago = 'credit_card', vr_venta_neto, 0)), 6) AS credit_card,
       round(fsum(if(tipo_pago = 'debit_card', vr_venta_neto, 0)), 6) AS debit_card,
       round(fsum(if(tipo_pago = 'digital_wallet', vr_venta_neto, 0)), 6) AS digital_wallet,
       abs(round(ventas_netas - cash - credit_card - debit_card - digital_wallet, 6))
           AS other_payment,
       count(*) FILTER (ind_venta_descuento) / count(*) AS cuota_con_descuento
FROM fact_ventas JOIN dim_tiendas USING (id_tienda)
WHERE fec_trans IS NOT NULL
GROUP BY mes, id_pais, canal_venta
