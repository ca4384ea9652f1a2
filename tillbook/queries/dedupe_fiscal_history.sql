-- One row per fiscal document, with its number of copies.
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
counted AS (
    SELECT tipo_documento, serial_impresora, num_documento, count(*) AS copies
    FROM fiscal_history
    GROUP BY ALL
)
SELECT d.*, c.copies
FROM documents AS d
JOIN counted AS c USING (tipo_documento, serial_impresora, num_documento)
