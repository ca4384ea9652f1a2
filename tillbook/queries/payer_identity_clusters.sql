-- Each tax id's cluster, by following every shared card and phone.
WITH RECURSIVE payers AS (
    SELECT DISTINCT trim(rif) AS rif,
        nullif(trim(pan_pci), '') AS card,
        nullif(trim(telefono), '') AS phone
    FROM gateway_history
    WHERE trim(rif) NOT IN ('', 'V-00000000')
),
links AS (
    SELECT p.rif AS a, q.rif AS b FROM payers AS p JOIN payers AS q USING (card)
    UNION ALL
    SELECT p.rif, q.rif FROM payers AS p JOIN payers AS q USING (phone)
),
reached (rif, other) AS (
    SELECT rif, rif FROM payers
    UNION
    SELECT rif, b FROM reached JOIN links ON a = other
)
SELECT rif, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY rif
