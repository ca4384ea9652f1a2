-- Per feed and day of the lake, its files and bytes, and those whose names are not loaded yet.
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
),
decided AS (
    SELECT feed, octet_length(content) AS size,
        try_strptime(regexp_extract(path, '^[^/]*/(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d')::DATE AS folder_date,
        NOT EXISTS (
            SELECT 1 FROM load_ledger AS l
            WHERE l.feed = c.feed AND split_part(l.filename, '/', -1) = c.basename
        ) AS is_new
    FROM classified AS c
    WHERE feed IS NOT NULL
)
SELECT feed, folder_date, count(*) AS files, sum(size)::BIGINT AS bytes,
    count(*) FILTER (is_new) AS new_files, coalesce(sum(size) FILTER (is_new), 0)::BIGINT AS new_bytes
FROM decided
GROUP BY feed, folder_date
