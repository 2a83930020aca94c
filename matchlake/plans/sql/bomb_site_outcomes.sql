-- Live plants, defuses and explosions per match and site.
WITH rec AS (
  SELECT demo_name, seq, arg_min(event_name, ingested_at) AS event_name, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name IN ('bomb_planted', 'bomb_defused', 'bomb_exploded') GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, event_name, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), g AS (
  SELECT demo_name, event_name, tick, CASE WHEN json_type(j, '$.site') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.site') AS INTEGER) END AS site FROM j
), starts AS (
  SELECT demo_name, min(tick) AS start_tick FROM game_events
  WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
)
SELECT demo_name, site,
  count(*) FILTER (WHERE event_name = 'bomb_planted')::BIGINT AS planted, count(*) FILTER (WHERE event_name = 'bomb_defused')::BIGINT AS defused,
  count(*) FILTER (WHERE event_name = 'bomb_exploded')::BIGINT AS exploded
FROM g JOIN starts s USING (demo_name) WHERE g.tick > s.start_tick AND site IS NOT NULL GROUP BY ALL
