-- The runs of numbers missing from each printer's sequences.
WITH present AS (
    SELECT serial_impresora, tipo_documento, try_cast(num_documento AS BIGINT) AS number,
        min(fecha_documento) AS earliest, max(fecha_documento) AS latest
    FROM fiscal_history
    WHERE serial_impresora IS NOT NULL AND regexp_full_match(num_documento, '[0-9]{1,18}')
    GROUP BY ALL
)
SELECT serial_impresora, tipo_documento,
    lag(number) OVER numbers + 1 AS first_missing,
    number - 1 AS last_missing,
    number - lag(number) OVER numbers - 1 AS missing,
    lag(latest) OVER numbers AS date_before,
    earliest AS date_after
FROM present
WINDOW numbers AS (PARTITION BY serial_impresora, tipo_documento ORDER BY number)
QUALIFY missing > 0
