SELECT *, year(fec_trans)::INT AS year, month(fec_trans)::INT AS month FROM kpi_ventas_diarias
