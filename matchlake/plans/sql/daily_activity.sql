-- Per name date: demo files landed, decoded and distinct players.
WITH m AS (
  SELECT regexp_extract(path, '[^/]*$') AS file_name, TRY_CAST(TRY_STRPTIME(path[-17:-8], '%Y-%m-%d') AS DATE) AS match_date
  FROM demo_files WHERE suffix(path, '.dem')
), d AS (SELECT * FROM m WHERE match_date IS NOT NULL)
SELECT match_date, count(*)::BIGINT AS files,
  count(*) FILTER (WHERE file_name IN (SELECT demo_name FROM game_events))::BIGINT AS decoded,
  (SELECT count(DISTINCT p.steamid) FROM players p WHERE p.steamid <> 0 AND p.demo_name IN (SELECT file_name FROM d d2 WHERE d2.match_date = d.match_date))::BIGINT AS players
FROM d GROUP BY match_date
