SELECT DISTINCT * FROM fact_ventas
