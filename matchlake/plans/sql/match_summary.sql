-- One line per started match.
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
), rec AS (
  SELECT demo_name, seq, arg_min(event_name, ingested_at) AS event_name, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'player_death' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, event_name, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), deaths AS (
  SELECT demo_name, seq, tick, CASE WHEN json_type(j, '$.attacker_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.attacker_steamid') AS BIGINT) END AS attacker_steamid,
    CASE WHEN json_type(j, '$.player_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.player_steamid') AS BIGINT) END AS player_steamid, CASE WHEN json_type(j, '$.assister') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.assister') AS INTEGER) END AS assister,
    CASE WHEN json_type(j, '$.headshot') = 'BOOLEAN' THEN TRY_CAST(json_extract_string(j, '$.headshot') AS BOOLEAN) END AS headshot, CASE WHEN json_type(j, '$.weapon') = 'VARCHAR' THEN json_extract_string(j, '$.weapon') END AS weapon
  FROM j
), starts AS (
  SELECT demo_name, min(tick) AS start_tick FROM game_events
  WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
), live AS (
  SELECT d.* FROM deaths d JOIN starts s USING (demo_name) WHERE d.tick > s.start_tick
), maps AS (SELECT DISTINCT demo_name, map_name FROM match_headers WHERE map_name IS NOT NULL), lr AS (
  SELECT r.demo_name, count(*)::BIGINT AS live_rounds, max(r.tick) AS last_tick FROM rounds r JOIN starts s USING (demo_name) WHERE r.tick > s.start_tick GROUP BY ALL
), lk AS (SELECT demo_name, count(*)::BIGINT AS live_kills FROM live GROUP BY ALL
), pl AS (SELECT demo_name, count(DISTINCT steamid)::BIGINT AS players FROM players WHERE steamid <> 0 GROUP BY ALL)
SELECT s.demo_name, s.start_tick, m.map_name, coalesce(lr.live_rounds, 0)::BIGINT AS live_rounds, coalesce(lk.live_kills, 0)::BIGINT AS live_kills,
  coalesce(pl.players, 0)::BIGINT AS players, CAST(lr.last_tick - s.start_tick AS INTEGER) AS duration_ticks
FROM starts s LEFT JOIN maps m USING (demo_name) LEFT JOIN lr USING (demo_name) LEFT JOIN lk USING (demo_name) LEFT JOIN pl USING (demo_name)
