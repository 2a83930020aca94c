-- Kills per live round and running total per rostered player.
WITH rec AS (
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
), rrec AS (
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
), inr AS (
  SELECT l.*, sp.round_no FROM live l JOIN spans sp ON sp.demo_name = l.demo_name
  AND (sp.lo IS NULL OR l.tick > sp.lo) AND l.tick <= sp.hi
), lr AS (
  SELECT r.demo_name, r.round_no FROM rounds r JOIN starts s USING (demo_name) WHERE r.tick > s.start_tick
), pl AS (SELECT DISTINCT demo_name, steamid FROM players WHERE steamid <> 0
), k AS (SELECT demo_name, round_no, attacker_steamid AS steamid, count(*) AS n FROM inr WHERE attacker_steamid IS NOT NULL GROUP BY ALL
), g AS (
  SELECT pl.demo_name, pl.steamid, lr.round_no, coalesce(k.n, 0)::BIGINT AS round_kills FROM pl JOIN lr USING (demo_name)
  LEFT JOIN k ON k.demo_name = pl.demo_name AND k.steamid = pl.steamid AND k.round_no = lr.round_no
)
SELECT demo_name, steamid, round_no, round_kills,
  sum(round_kills) OVER (PARTITION BY demo_name, steamid ORDER BY round_no ROWS UNBOUNDED PRECEDING)::BIGINT AS running_kills FROM g
