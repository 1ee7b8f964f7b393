"""Explicit schemas for all tables. Schema inference is never used.

Source extracts encode numbers, dates and booleans as text, so the source schemas keep them as
strings and the Silver layer parses them.
"""

_SALE_SCHEMA = """
    id_trans bigint, id_miembro bigint, id_tienda bigint, art_id bigint, fec_trans string,
    hra_trans string, qty_vendida string, precio_unitario_venta string, descuento_aplicado string,
    tipo_pago string, canal_venta string"""

_MEMBER_SCHEMA = """
    id_miembro bigint, fec_registro string, id_ciudad string, genero string, rango_edad string,
    canal_pref string, activo string, fec_ultima_compra string"""

_STOCK_SNAPSHOT_SCHEMA = """
    id_snapshot bigint, art_id bigint, id_tienda bigint, fec_snapshot string, stock_fisico string,
    stock_transito string, stock_reservado string, stock_minimo_config string,
    stock_maximo_config string"""

AUDIT = "ingestion_timestamp timestamp_ntz, source_system string, batch_id string"

# The seven tables received as full extracts from the operational systems.
SOURCE = {
    "mstr_proveedores": """
        id_proveedor bigint, razon_social string, pais_origen string, tiempo_repo_dias string,
        calificacion_calidad string, activo string""",
    "mstr_articulos": """
        art_id bigint, cod_barra string, desc_art string, id_categ_n1 string, id_categ_n2 string,
        id_categ_n3 string, id_proveedor bigint, precio_lista string, peso_kg string,
        unid_medida string, activo string, fec_alta string""",
    "mstr_tiendas": """
        id_tienda bigint, nom_tienda string, tipo_tienda string, id_ciudad string, id_pais string,
        metros_cuadrados bigint, activo string, fec_apertura string""",
    "crm_miembros": _MEMBER_SCHEMA,
    "trans_ventas": _SALE_SCHEMA,
    "inv_stock_diario": _STOCK_SNAPSHOT_SCHEMA,
    "post_devoluciones": """
        id_devolucion bigint, id_trans_origen bigint, art_id bigint, id_tienda bigint,
        fec_devolucion string, qty_devuelta string, motivo_cod string, canal_devolucion string,
        estado_devolucion string, vr_reembolso string""",
}

# Incremental feeds: audited loads, goods receipts, erasure requests, files, logs and clickstream.
FEEDS = {
    "bronze_ventas": f"{_SALE_SCHEMA}, {AUDIT}",
    "bronze_miembros": f"{_MEMBER_SCHEMA}, {AUDIT}",
    "bronze_stock": f"{_STOCK_SNAPSHOT_SCHEMA}, {AUDIT}",
    "inv_recepciones": """
        id_recepcion bigint, art_id bigint, id_tienda bigint, fec_pedido string,
        fec_recepcion string, qty_recibida string""",
    "crm_borrados": "id_solicitud bigint, id_miembro bigint, fec_solicitud string",
    "landing_ventas": "file_name string, line_no bigint, raw_line string",
    "ctl_run_events": """
        event_id bigint, source_system string, run_id string, event_type string,
        event_time timestamp_ntz, run_status string, execution_mode string, orchestrator string,
        tables_processed bigint, records_processed bigint""",
    "ctl_ingest_log": """
        batch_id string, source_system string, ingestion_timestamp timestamp_ntz,
        table_name string, records_processed bigint, file_size_mb double,
        duration_seconds double""",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}

INPUTS = SOURCE | FEEDS

SILVER = {
    "mstr_proveedores": """
        id_proveedor bigint, razon_social string, pais_origen string, tiempo_repo_dias double,
        calificacion_calidad double, activo boolean""",
    "mstr_articulos": """
        art_id bigint, cod_barra string, desc_art string, id_categ_n1 string, id_categ_n2 string,
        id_categ_n3 string, id_proveedor bigint, precio_lista double, peso_kg double,
        unid_medida string, activo boolean, fec_alta date""",
    "mstr_tiendas": """
        id_tienda bigint, nom_tienda string, tipo_tienda string, id_ciudad string, id_pais string,
        metros_cuadrados bigint, activo boolean, fec_apertura date,
        zona_distribucion_asignada string""",
    "crm_miembros": """
        id_miembro bigint, fec_registro date, id_ciudad string, genero string, rango_edad string,
        canal_pref string, activo boolean, fec_ultima_compra date, antiguedad_dias bigint""",
    "trans_ventas": """
        id_trans bigint, id_miembro bigint, id_tienda bigint, art_id bigint, fec_trans date,
        hra_trans string, qty_vendida double, precio_unitario_venta double,
        descuento_aplicado double, tipo_pago string, canal_venta string, venta_bruta double,
        vr_venta_neto double, ind_venta_descuento boolean""",
    "inv_stock_diario": """
        id_snapshot bigint, art_id bigint, id_tienda bigint, fec_snapshot date,
        stock_fisico double, stock_transito double, stock_reservado double,
        stock_minimo_config double, stock_maximo_config double""",
    "post_devoluciones": """
        id_devolucion bigint, id_trans_origen bigint, art_id bigint, id_tienda bigint,
        fec_devolucion date, qty_devuelta double, motivo_cod string, canal_devolucion string,
        estado_devolucion string, vr_reembolso double, motivo_desc string""",
}

GOLD = {
    "dim_productos": """
        art_id bigint, cod_barra string, desc_art string, categoria_n1 string, categoria_n2 string,
        categoria_n3 string, id_proveedor bigint, proveedor string, pais_origen string,
        tiempo_repo_dias double, calificacion_calidad double, precio_lista double,
        margen_estimado_pct double, margen_estimado_valor double, peso_kg double,
        unid_medida string, activo boolean, fec_alta date""",
    "dim_tiendas": """
        id_tienda bigint, nom_tienda string, tipo_tienda string, id_ciudad string, id_pais string,
        zona_distribucion_asignada string, metros_cuadrados bigint, activo boolean,
        fec_apertura date""",
    "dim_clientes": """
        id_miembro bigint, id_miembro_hash string, fec_registro date, id_ciudad string,
        genero string, rango_edad string, canal_pref string, activo boolean,
        fec_ultima_compra date, antiguedad_dias bigint""",
    "fact_ventas": """
        id_trans bigint, id_miembro bigint, id_tienda bigint, art_id bigint, fec_trans date,
        hra_trans string, qty_vendida double, precio_unitario_venta double,
        descuento_aplicado double, venta_bruta double, vr_venta_neto double,
        ind_venta_descuento boolean, tipo_pago string, canal_venta string""",
    "fact_inventario": """
        id_snapshot bigint, art_id bigint, id_tienda bigint, fec_snapshot date,
        stock_fisico double, stock_transito double, stock_reservado double,
        stock_minimo_config double, stock_maximo_config double, promedio_consumo_14dias double,
        cobertura_dias double, diferencia_stock_minimo double, alerta_quiebre boolean""",
    "fact_devoluciones": """
        id_devolucion bigint, id_trans_origen bigint, art_id bigint, id_tienda bigint,
        fec_devolucion date, qty_devuelta double, motivo_cod string, motivo_desc string,
        canal_devolucion string, estado_devolucion string, vr_reembolso double,
        precio_unitario_venta double, vr_venta_neto double, canal_venta string,
        categoria_n1 string, categoria_n2 string, categoria_n3 string,
        tasa_devolucion_articulo double""",
    "fact_rfm_clientes": """
        id_miembro bigint, ultima_transaccion date, recencia_dias bigint, frecuencia_90d bigint,
        valor_monetario_90d double, r_score int, f_score int, m_score int, segmento_rfm string,
        segmento_valor string""",
    "kpi_ventas_diarias": """
        fec_trans date, id_pais string, canal_venta string, categoria_n1 string,
        ventas_netas double, unidades_vendidas double, transacciones bigint,
        descuento_total double, venta_bruta double, ticket_promedio double,
        tasa_descuento_promedio double, ventas_netas_semana_anterior double,
        variacion_vs_semana_anterior double""",
    "kpi_top_articulos_categoria": """
        categoria_n1 string, ranking_categoria int, art_id bigint, desc_art string,
        ventas_netas double, unidades_vendidas double, transacciones bigint""",
}

RUN_HISTORY = """
    start_event_id bigint, source_system string, run_id string, run_status string,
    execution_mode string, orchestrator string, started_at timestamp_ntz,
    finished_at timestamp_ntz, duration_seconds double, tables_processed bigint,
    records_processed bigint, updated_at timestamp_ntz"""


def column_types(schema: str) -> dict[str, str]:
    """Map each column of a flat DDL schema to its type, preserving column order."""
    return dict(column.split() for column in schema.split(","))


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return list(column_types(schema))


def project_schema(schema: str, columns: list[str]) -> str:
    """Return a DDL schema containing only the given columns."""
    types = column_types(schema)
    return ", ".join(f"{name} {types[name]}" for name in columns)
