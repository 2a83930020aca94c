-- Every damage record with health and armour damage capped at 100 per hit.
WITH rec AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'player_hurt' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), h AS (
  SELECT demo_name, seq, CASE WHEN json_type(j, '$.dmg_health') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.dmg_health') AS INTEGER) END AS dmg_health, CASE WHEN json_type(j, '$.dmg_armor') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.dmg_armor') AS INTEGER) END AS dmg_armor FROM j
)
SELECT demo_name, seq, dmg_health, CASE WHEN dmg_health > 100 THEN 100 ELSE dmg_health END AS capped_health,
  dmg_armor, CASE WHEN dmg_armor > 100 THEN 100 ELSE dmg_armor END AS capped_armor FROM h
