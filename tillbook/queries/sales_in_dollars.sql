-- Each branch's daily sales at the latest dollar rate on or before the day.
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
sales AS (
    SELECT etiqueta, fecha_documento AS fecha, count(*) AS invoices,
        coalesce(sum(total::VARCHAR::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS total_bs
    FROM documents
    WHERE tipo_documento = 'FACTURA' AND etiqueta <> 'CONTINGENCIA_FINAL_LOCAL'
    GROUP BY ALL
),
votes AS (
    SELECT
        try_strptime(
            fecha_transaccion, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S']
        )::DATE AS rate_date,
        tasa_cambio AS rate,
        count(*) AS quotes
    FROM gateway_history
    WHERE moneda_cambio = 'USD' AND tasa_cambio > 0
    GROUP BY ALL
),
rates AS (
    SELECT rate_date, rate
    FROM votes
    WHERE rate_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY quotes DESC, rate) = 1
)
SELECT sales.*, rate_date, rate, total_bs::DOUBLE / rate AS total_usd
FROM sales ASOF LEFT JOIN rates ON fecha >= rate_date
