-- Listed demo names not held in the landing folder.
SELECT file_name, max(size) AS listed_size, min(listed_at) AS first_listed, max(listed_at) AS last_listed
FROM server_listing WHERE suffix(file_name, '.dem')
  AND file_name NOT IN (SELECT regexp_extract(path, '[^/]*$') FROM demo_files)
GROUP BY file_name
