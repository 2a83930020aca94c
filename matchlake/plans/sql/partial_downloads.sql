-- Held demo files shorter than the listed size.
WITH sizes AS (SELECT file_name, max(size) AS listed_size FROM server_listing WHERE size IS NOT NULL GROUP BY file_name)
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, length, listed_size
FROM demo_files JOIN sizes ON sizes.file_name = regexp_extract(path, '[^/]*$')
WHERE suffix(path, '.dem') AND length < listed_size
