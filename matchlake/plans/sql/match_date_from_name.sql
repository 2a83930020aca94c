-- Date slice of every landing-folder path, raw and parsed.
SELECT path, path[-17:-8] AS match_date_raw,
  CASE WHEN regexp_full_match(path[-17:-8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(path[-17:-8], '%Y-%m-%d') AS DATE) END AS match_date
FROM demo_files
