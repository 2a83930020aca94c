-- Capped health damage per live round, per attacker and demo.
WITH hrec AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'player_hurt' GROUP BY demo_name, seq
), hj AS (
  SELECT demo_name, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM hrec
), hurts AS (
  SELECT demo_name, tick,
    CASE WHEN json_type(j, '$.attacker_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.attacker_steamid') AS BIGINT) END AS attacker_steamid,
    CASE WHEN json_type(j, '$.dmg_health') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.dmg_health') AS INTEGER) END AS dmg_health
  FROM hj
), starts AS (
  SELECT demo_name, min(tick) AS start_tick FROM game_events
  WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
), tot AS (
  SELECT h.demo_name, h.attacker_steamid,
    coalesce(sum(CASE WHEN h.dmg_health > 100 THEN 100 ELSE h.dmg_health END), 0)::BIGINT AS tot_dmg_health
  FROM hurts h JOIN starts s USING (demo_name)
  WHERE h.tick > s.start_tick AND h.attacker_steamid IS NOT NULL AND h.attacker_steamid <> 0 GROUP BY ALL
), rounds AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick FROM game_events WHERE event_name = 'round_end' GROUP BY ALL
), lr AS (
  SELECT r.demo_name, count(*)::BIGINT AS live_rounds FROM rounds r JOIN starts s USING (demo_name)
  WHERE r.tick > s.start_tick GROUP BY ALL
)
SELECT demo_name, attacker_steamid, tot_dmg_health, live_rounds, tot_dmg_health / live_rounds AS adr
FROM tot JOIN lr USING (demo_name)
