-- Each credit note with its invoice and all that was refunded on it.
WITH documents AS (
    SELECT *
    FROM fiscal_history
    WHERE serial_impresora IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tipo_documento, serial_impresora, num_documento
        ORDER BY etiqueta = 'CONTINGENCIA_FINAL_LOCAL', processed_at DESC,
            num_factura_origen NULLS FIRST, serial_control NULLS FIRST, fecha_documento,
            hora_documento NULLS FIRST, rif_cliente NULLS FIRST, razon_social NULLS FIRST,
            subtotal NULLS FIRST, base_imponible_16 NULLS FIRST, iva_16 NULLS FIRST,
            medios_pago NULLS FIRST, cambio NULLS FIRST, igtf NULLS FIRST, total NULLS FIRST,
            etiqueta, filename, gmail_msg_id NULLS FIRST
    ) = 1
),
invoices AS (
    SELECT *
    FROM documents
    WHERE tipo_documento = 'FACTURA'
    QUALIFY row_number() OVER (
        PARTITION BY serial_impresora, ltrim(num_documento, '0') ORDER BY num_documento
    ) = 1
),
linked AS (
    SELECT n.serial_impresora, n.num_documento,
        i.serial_impresora AS invoice_serial,
        i.num_documento AS invoice_number,
        i.total::VARCHAR::DECIMAL(20, 2) AS invoice_total,
        CASE WHEN i.num_documento IS NOT NULL THEN coalesce(
            sum(n.total::VARCHAR::DECIMAL(20, 2))
                OVER (PARTITION BY i.serial_impresora, i.num_documento),
            0
        ) END::DECIMAL(20, 2) AS credited,
        (n.fecha_documento - i.fecha_documento)::INTEGER AS days_after,
        i.etiqueta = 'CONTINGENCIA_FINAL_LOCAL' AS is_stub
    FROM documents AS n
    LEFT JOIN invoices AS i
        ON i.serial_impresora = coalesce(n.serial_control, n.serial_impresora)
        AND ltrim(i.num_documento, '0') = ltrim(n.num_factura_origen, '0')
    WHERE n.tipo_documento = 'NOTA DE CREDITO'
)
SELECT * EXCLUDE (is_stub),
    CASE
        WHEN invoice_number IS NULL THEN 'orphan'
        WHEN is_stub OR invoice_total IS NULL THEN 'unknown_total'
        WHEN credited > invoice_total THEN 'over_credited'
        ELSE 'ok'
    END AS status
FROM linked
