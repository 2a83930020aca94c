-- File name, stem and demo suffix test of every landing-folder path.
WITH n AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM demo_files)
SELECT path, file_name, CASE WHEN suffix(file_name, '.dem') THEN file_name[1:-5] ELSE file_name END AS stem,
  suffix(path, '.dem') AS is_demo FROM n
