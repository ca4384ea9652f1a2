-- Per branch, month and tender: payments, their amount and its share.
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
pieces AS (
    SELECT etiqueta, date_trunc('month', fecha_documento)::DATE AS month,
        unnest(regexp_extract_all(
            medios_pago, $$\{'medio': '[^']*', 'monto': (-?\d+(\.\d+)?|None)\}$$
        )) AS piece
    FROM documents
    WHERE tipo_documento = 'FACTURA'
),
tenders AS (
    SELECT etiqueta, month, split_part(piece, '''', 4) AS medio,
        count(*) AS payments,
        coalesce(
            sum(try_cast(rtrim(split_part(piece, ' ', -1), '}') AS DECIMAL(20, 2))), 0
        )::DECIMAL(20, 2) AS amount
    FROM pieces
    GROUP BY ALL
)
SELECT *,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY etiqueta, month), 0)::DOUBLE AS share
FROM tenders
