-- Damage records, earliest copy per (demo_name, seq), fields typed from the JSON payload.
WITH rec AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'player_hurt' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
)
SELECT demo_name, seq, tick,
  CASE WHEN json_type(j, '$.attacker_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.attacker_steamid') AS BIGINT) END AS attacker_steamid,
  CASE WHEN json_type(j, '$.player_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.player_steamid') AS BIGINT) END AS player_steamid,
  CASE WHEN json_type(j, '$.dmg_health') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.dmg_health') AS INTEGER) END AS dmg_health,
  CASE WHEN json_type(j, '$.dmg_armor') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.dmg_armor') AS INTEGER) END AS dmg_armor,
  CASE WHEN json_type(j, '$.health') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.health') AS INTEGER) END AS health,
  CASE WHEN json_type(j, '$.armor') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.armor') AS INTEGER) END AS armor,
  CASE WHEN json_type(j, '$.hitgroup') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.hitgroup') AS INTEGER) END AS hitgroup,
  CASE WHEN json_type(j, '$.weapon') = 'VARCHAR' THEN json_extract_string(j, '$.weapon') END AS weapon
FROM j
