SELECT s.*, version, id_ciudad, rango_edad, canal_pref
FROM (SELECT DISTINCT id_trans, id_miembro, fec_trans, vr_venta_neto FROM cleaned_sales) s
LEFT JOIN miembros_history h
  ON h.id_miembro = s.id_miembro
 AND valid_from <= fec_trans AND coalesce(valid_to, 'infinity') > fec_trans
