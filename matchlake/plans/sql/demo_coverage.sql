-- Which inputs exist for every demo name.
WITH files AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS demo_name FROM demo_files WHERE suffix(path, '.dem')),
names AS (
  SELECT demo_name FROM files UNION SELECT demo_name FROM game_events UNION SELECT demo_name FROM players UNION SELECT demo_name FROM match_headers
)
SELECT n.demo_name,
  n.demo_name IN (SELECT demo_name FROM files) AS has_file,
  n.demo_name IN (SELECT demo_name FROM game_events) AS has_events,
  n.demo_name IN (SELECT demo_name FROM players) AS has_roster,
  n.demo_name IN (SELECT demo_name FROM match_headers) AS has_header,
  n.demo_name IN (SELECT demo_name FROM game_events WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL) AS has_start
FROM names n
