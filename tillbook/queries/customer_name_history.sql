-- Each tax id's unbroken runs of invoices under one name.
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
named AS (
    SELECT regexp_replace(upper(rif_cliente), '[^A-Z0-9]', '', 'g') AS rif,
        upper(trim(regexp_replace(razon_social, '[\s\p{Z}]+', ' ', 'g'))) AS name,
        fecha_documento, hora_documento, serial_impresora, num_documento
    FROM documents
    WHERE tipo_documento = 'FACTURA' AND etiqueta <> 'CONTINGENCIA_FINAL_LOCAL'
),
placed AS (
    SELECT *,
        row_number() OVER invoices AS place,
        name IS DISTINCT FROM lag(name) OVER invoices AS is_renamed
    FROM named
    WHERE rif <> '' AND name <> ''
    WINDOW invoices AS (
        PARTITION BY rif
        ORDER BY fecha_documento, hora_documento NULLS FIRST, serial_impresora, num_documento
    )
),
runs AS (
    SELECT rif, version, name, min(fecha_documento) AS valid_from, count(*) AS invoices
    FROM (
        SELECT *, sum(is_renamed::INTEGER) OVER (PARTITION BY rif ORDER BY place) AS version
        FROM placed
    )
    GROUP BY ALL
)
SELECT rif, version::INTEGER AS version, name, valid_from,
    lead(valid_from) OVER (PARTITION BY rif ORDER BY version) AS valid_to,
    invoices
FROM runs
