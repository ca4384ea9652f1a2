-- Sales and taxes net of credit notes: per month and branch, per month, and in all.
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
signed AS (
    SELECT *,
        date_trunc('month', fecha_documento)::DATE AS month,
        CASE tipo_documento WHEN 'FACTURA' THEN 1 WHEN 'NOTA DE CREDITO' THEN -1 END AS sign
    FROM documents
)
SELECT month, etiqueta,
    count(*) FILTER (sign = 1) AS invoices,
    count(*) FILTER (sign = -1) AS credit_notes,
    coalesce(sum(sign * subtotal::VARCHAR::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS subtotal,
    coalesce(sum(sign * base_imponible_16::VARCHAR::DECIMAL(20, 2)), 0)::DECIMAL(20, 2)
        AS base_imponible_16,
    coalesce(sum(sign * iva_16::VARCHAR::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS iva_16,
    coalesce(sum(sign * igtf::VARCHAR::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS igtf,
    coalesce(sum(sign * total::VARCHAR::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS total
FROM signed
WHERE sign IS NOT NULL
GROUP BY ROLLUP (month, etiqueta)
