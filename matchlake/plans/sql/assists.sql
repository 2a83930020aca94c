-- Live assists per assisting user id other than nobody.
WITH rec AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'player_death' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), deaths AS (
  SELECT demo_name, seq, tick, CASE WHEN json_type(j, '$.attacker_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.attacker_steamid') AS BIGINT) END AS attacker_steamid, CASE WHEN json_type(j, '$.player_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.player_steamid') AS BIGINT) END AS player_steamid, CASE WHEN json_type(j, '$.assister') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.assister') AS INTEGER) END AS assister,
    CASE WHEN json_type(j, '$.headshot') = 'BOOLEAN' THEN TRY_CAST(json_extract_string(j, '$.headshot') AS BOOLEAN) END AS headshot, CASE WHEN json_type(j, '$.weapon') = 'VARCHAR' THEN json_extract_string(j, '$.weapon') END AS weapon
  FROM j
), starts AS (
  SELECT demo_name, min(tick) AS start_tick FROM game_events
  WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
), live AS (
  SELECT d.* FROM deaths d JOIN starts s USING (demo_name) WHERE d.tick > s.start_tick
)
SELECT demo_name, assister, count(*)::BIGINT AS assist FROM live WHERE assister <> 0 GROUP BY ALL
