-- Which files are new by their bytes, and which of those the name rule hides.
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
files AS (
    SELECT path, feed, etiqueta, basename, sha256(content) AS sha256,
        EXISTS (
            SELECT 1 FROM load_ledger AS l WHERE l.feed = c.feed AND l.filename = c.path
        ) AS loaded,
        EXISTS (
            SELECT 1 FROM load_ledger AS l
            WHERE l.feed = c.feed AND split_part(l.filename, '/', -1) = c.basename
        ) AS skipped
    FROM classified AS c
    WHERE feed IS NOT NULL
),
decided AS (
    SELECT *,
        CASE
            WHEN loaded THEN 'loaded'
            WHEN bool_or(loaded) OVER twins OR path > min(path) OVER twins THEN 'duplicate'
            ELSE 'new'
        END AS decision
    FROM files
    WINDOW twins AS (PARTITION BY feed, etiqueta, basename, sha256)
)
SELECT path, feed, sha256, decision, decision = 'new' AND skipped AS hidden_by_name
FROM decided
