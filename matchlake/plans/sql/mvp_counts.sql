-- Live round MVP awards per player and match.
WITH rec AS (
  SELECT demo_name, seq, arg_min(event_name, ingested_at) AS event_name, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'round_mvp' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, event_name, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), m AS (
  SELECT demo_name, tick, CASE WHEN json_type(j, '$.player_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.player_steamid') AS BIGINT) END AS player_steamid FROM j
), starts AS (
  SELECT demo_name, min(tick) AS start_tick FROM game_events
  WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
)
SELECT demo_name, player_steamid, count(*)::BIGINT AS mvps FROM m JOIN starts s USING (demo_name)
WHERE m.tick > s.start_tick AND player_steamid IS NOT NULL GROUP BY ALL
