-- The distinct file names that each feed has loaded.
SELECT DISTINCT feed, split_part(filename, '/', -1) AS basename
FROM load_ledger
WHERE split_part(filename, '/', -1) <> ''
