-- Each lake file's name, branch, folder date and feed.
WITH classified AS (
    SELECT *,
        upper(split_part(path, '/', 1)) AS etiqueta,
        CASE
            WHEN upper(basename) LIKE 'REPZ%.TXT' THEN 'z'
            WHEN upper(basename) LIKE 'FAC%.TXT' THEN 'facturas'
            WHEN upper(basename) LIKE 'NDC%.TXT' OR upper(basename) LIKE 'NC%.TXT' THEN 'nc'
            WHEN upper(basename) LIKE '%.XLSX' OR upper(basename) LIKE '%.XLS' THEN CASE
                WHEN upper(basename) LIKE '%LIQUIDACION%' THEN 'ubii'
                WHEN upper(basename) LIKE '%ORDERDETAILS%' THEN 'pedidosya'
                WHEN upper(basename) LIKE '%TRANSACCIONES%' THEN 'megasoft'
            END
            WHEN upper(basename) LIKE '%.JSON' THEN 'credicard'
        END AS feed
    FROM (SELECT *, split_part(path, '/', -1) AS basename FROM lake_objects)
)
SELECT path, basename, etiqueta,
    try_strptime(
        regexp_extract(path, '^[^/]*/(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d'
    )::DATE AS folder_date,
    feed
FROM classified
