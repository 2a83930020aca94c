-- Live round wins by side per map.
WITH rrec AS (
  SELECT demo_name, seq, arg_min(event_name, ingested_at) AS event_name, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'round_end' GROUP BY demo_name, seq
), rj AS (
  SELECT demo_name, seq, event_name, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rrec
), rounds AS (
  SELECT demo_name, seq, tick, CASE WHEN json_type(j, '$.winner') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.winner') AS INTEGER) END AS winner,
    CAST(row_number() OVER (PARTITION BY demo_name ORDER BY tick ASC NULLS LAST, seq) AS INTEGER) AS round_no
  FROM rj
), spans AS (
  SELECT demo_name, round_no, tick AS hi, lag(tick) OVER (PARTITION BY demo_name ORDER BY round_no) AS lo FROM rounds WHERE tick IS NOT NULL
), starts AS (
  SELECT demo_name, min(tick) AS start_tick FROM game_events
  WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
), maps AS (SELECT DISTINCT demo_name, map_name FROM match_headers WHERE map_name IS NOT NULL)
SELECT m.map_name, count(*) FILTER (WHERE r.winner = 3)::BIGINT AS ct_wins, count(*) FILTER (WHERE r.winner = 2)::BIGINT AS t_wins,
  count(*) FILTER (WHERE r.winner NOT IN (2, 3))::BIGINT AS other_wins, count(DISTINCT r.demo_name)::BIGINT AS demos
FROM rounds r JOIN starts s USING (demo_name) JOIN maps m USING (demo_name)
WHERE r.tick > s.start_tick GROUP BY m.map_name
