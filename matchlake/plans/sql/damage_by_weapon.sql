-- Hits and capped damage per attacker and weapon.
WITH rec AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'player_hurt' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), hurts AS (
  SELECT demo_name, seq, tick, CASE WHEN json_type(j, '$.attacker_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.attacker_steamid') AS BIGINT) END AS attacker_steamid,
    CASE WHEN json_type(j, '$.dmg_health') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.dmg_health') AS INTEGER) END AS dmg_health, CASE WHEN json_type(j, '$.dmg_armor') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.dmg_armor') AS INTEGER) END AS dmg_armor,
    CASE WHEN json_type(j, '$.hitgroup') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.hitgroup') AS INTEGER) END AS hitgroup, CASE WHEN json_type(j, '$.weapon') = 'VARCHAR' THEN json_extract_string(j, '$.weapon') END AS weapon
  FROM j
), starts AS (
  SELECT demo_name, min(tick) AS start_tick FROM game_events
  WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
), live AS (
  SELECT h.* FROM hurts h JOIN starts s USING (demo_name) WHERE h.tick > s.start_tick
)
SELECT demo_name, attacker_steamid, weapon, count(*)::BIGINT AS hits,
  coalesce(sum(CASE WHEN dmg_health > 100 THEN 100 ELSE dmg_health END), 0)::BIGINT AS dmg_health,
  coalesce(sum(CASE WHEN dmg_armor > 100 THEN 100 ELSE dmg_armor END), 0)::BIGINT AS dmg_armor
FROM live WHERE attacker_steamid IS NOT NULL AND attacker_steamid <> 0 AND weapon IS NOT NULL GROUP BY ALL
