"""DDL schemas for each document type.

Statement columns are listed in source file order and mapped by position, since headers are unreliable.
"""

PROVENANCE = (
    "etiqueta string, filename string, gmail_msg_id string, processed_at timestamp"
)

FISCAL_DOCUMENT = """
    num_documento string, tipo_documento string, num_factura_origen string, serial_control string,
    fecha_documento date, hora_documento string, rif_cliente string, razon_social string,
    serial_impresora string, subtotal double, base_imponible_16 double, iva_16 double,
    medios_pago string, cambio double, igtf double, total double"""

UBII_SETTLEMENT = """
    fecha_cierre date, terminal string, oficina string, nro_lote bigint, tipo string,
    inmediata string, monto double, monto_tdc double, monto_tdd double, comision_tdc double,
    comision_islr double, comision_tdd double, comision_transferencia double,
    comision_inmediata double, comision_fee double, monto_cuota_credito double,
    monto_gastos_admin_credito double, monto_gastos_reactivacion_credito double,
    monto_nota_debito double, monto_ajuste_liquidacion double, monto_a_liquidar double,
    monto_tdc_visa double, comision_tdc_visa double, islr_tdc_visa double,
    comision_transferencia_visa double, monto_a_liquidar_visa double"""

UBII_TRANSACTION = """
    nro_lote bigint, fecha date, hora string, tipo_transaccion string, referencia string,
    tarjeta string, tipo_tarjeta string, codigo_aprobacion string, monto double, total double,
    monto_tasa string, monto_comision double, tasa_islr string, monto_islr double,
    reversada boolean"""

DELIVERY_ORDER = """
    nombre_local string, nro_pedido string, id_local string, metodo_entrega string,
    forma_pago string, pedido_programado string, direccion_restaurante string,
    estado_pedido string, fecha_pedido string, aceptado_en string, lista_retiro string,
    repartidor_cerca string, retirado_del_local string, entregado_el string,
    tiene_reclamos string, motivo_reclamo string, cancelado_el string, motivo_rechazo string,
    responsable_rechazo string, total_pedido double, tarifa_minima_pedido double,
    resarcimientos double, cargo_impositivo double, tarifa_pago double,
    descuentos_subsidiados_tienda double, voucher_subsidiado_tienda double, comision double,
    cargos double, cargos_descuentos_fugaces double, tarifa_servicios_publicidad double,
    es_pagadero string, pagado string, ingreso_estimado string, monto_efectivo_cobrado double,
    monto_adeudado_pedidosya double, monto_pago double, descuento_financiado_pedidosya double,
    voucher_financiado_pedidosya double, descuento_total double, total_voucher double,
    monto_impuestos double, articulos string"""

GATEWAY_TRANSACTION = """
    fecha_transaccion string, merchant_name string, afiliado string, caja string,
    terminal string, seq_num bigint, pan_pci string, rif string, transaction_name string,
    acquirer_name string, card_name string, auth_id string, ref string, rrn string,
    fecha_cierre string, lote string, reversar bigint, anulada bigint, codigo_respuesta string,
    telefono string, monto double, tasa_cambio double, monto_cambio double,
    moneda_cambio string"""

CREDICARD_TRANSACTION = """
    afiliado string, fecha date, lote bigint, terminal string, producto string, banco string,
    tarjeta string, autorizacion string, monto double, comision double, islr double,
    abonado double"""

PLATCO_TRANSACTION = """
    terminal string, nro_lote string, secuencia string, fecha_sesion date,
    tipo_transaccion string, tarjeta string, nro_autorizacion string, fecha_transaccion date,
    tipo_captura string, monto double, descuento double, retencion_islr double, estado string,
    fecha_abono date, monto_abonado double"""

TRANSFER_ALERT = """
    banco string, emisor string, monto_usd double, fecha date, referencia string, memo string"""

# Labels of the tax lines printed in every section of a day-close report, keyed by column suffix.
TAX_LINES = {
    "exento": "EXENTO",
    "bi_g16": "BI G (16,00%)",
    "iva_g16": "IVA G (16,00%)",
    "bi_r8": "BI R (8,00%)",
    "iva_r8": "IVA R (8,00%)",
    "bi_a31": "BI A (31,00%)",
    "iva_a31": "IVA A (31,00%)",
    "percibido": "PERCIBIDO",
}


def parse_column_types(ddl: str) -> dict[str, str]:
    """Parse a flat DDL string such as ``a string, b double`` into ``{name: type}``."""
    tokens = ddl.split()
    return {
        name: data_type.rstrip(",")
        for name, data_type in zip(tokens[::2], tokens[1::2], strict=True)
    }


def _tax_columns_ddl(*sections: str) -> str:
    return ", ".join(
        f"{section}_{suffix} double" for section in sections for suffix in TAX_LINES
    )


# The provenance columns are in the middle of this schema, where warehouse users expect them.
DAY_CLOSE = f"""
    id_reporte_z string, serial_impresora string, fecha_reporte date, hora_reporte string,
    total_gaveta double, num_facturas bigint, num_dnf bigint, num_nc bigint,
    subtotal_descuentos double, iva_descuentos double, total_descuentos double,
    subtotal_anulaciones double, iva_anulaciones double, total_anulaciones double,
    subtotal_correcciones double, iva_correcciones double, total_correcciones double,
    subtotal_venta double, iva_venta double, igtf_venta double, total_venta double, bi_igtf double,
    subtotal_nota_debito double, iva_nota_debito double, igtf_nota_debito double,
    total_nota_debito double, subtotal_nota_credito double, iva_nota_credito double,
    igtf_nota_credito double, total_nota_credito double,
    ultima_factura string, ult_nota_debito string, ult_nota_credito string, ultimo_dnf string,
    medios_pago string, {PROVENANCE},
    fecha_ultima_factura string, hora_ultima_factura string,
    fecha_ult_nota_debito string, hora_ult_nota_debito string,
    fecha_ult_nota_credito string, hora_ult_nota_credito string,
    fecha_ultimo_dnf string, hora_ultimo_dnf string,
    ultimo_rmf string, fecha_ultimo_rmf string, hora_ultimo_rmf string,
    {_tax_columns_ddl("recargos")},
    subtotal_recargos double, iva_recargos double, total_recargos double,
    {_tax_columns_ddl("descuentos", "anulaciones", "correcciones", "ventas")},
    {_tax_columns_ddl("nd")}, nd_bi_igtf double, {_tax_columns_ddl("nc")}, nc_bi_igtf double"""
