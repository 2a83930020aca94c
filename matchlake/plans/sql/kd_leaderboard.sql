-- The 100 players with the most net kills.
WITH board AS (
-- separate counts joined to the roster.
WITH rec AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'player_death' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), deaths AS (
  SELECT demo_name, seq, tick,
    CASE WHEN json_type(j, '$.attacker_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.attacker_steamid') AS BIGINT) END AS attacker_steamid,
    CASE WHEN json_type(j, '$.player_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.player_steamid') AS BIGINT) END AS player_steamid,
    CASE WHEN json_type(j, '$.assister') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.assister') AS INTEGER) END AS assister,
    CASE WHEN json_type(j, '$.headshot') = 'BOOLEAN' THEN TRY_CAST(json_extract_string(j, '$.headshot') AS BOOLEAN) END AS headshot
  FROM j
), starts AS (
  SELECT demo_name, min(tick) AS start_tick FROM game_events
  WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
), live AS (
  SELECT d.* FROM deaths d JOIN starts s USING (demo_name) WHERE d.tick > s.start_tick
), entries AS (
  SELECT DISTINCT demo_name, user_id, steamid, name, starting_side FROM players
), roster AS (
  SELECT demo_name, steamid, arg_min(name, user_id) AS name, min(user_id) AS user_id,
         CASE WHEN steamid <> 0 THEN arg_min(starting_side, user_id) END AS side
  FROM entries WHERE demo_name IN (SELECT demo_name FROM starts) GROUP BY demo_name, steamid
), sided AS (
  SELECT l.*, a.side AS attacker_side, v.side AS player_side FROM live l
  LEFT JOIN roster a ON a.demo_name = l.demo_name AND a.steamid = l.attacker_steamid AND a.steamid <> 0
  LEFT JOIN roster v ON v.demo_name = l.demo_name AND v.steamid = l.player_steamid AND v.steamid <> 0
), gross AS (
  SELECT demo_name, attacker_steamid AS steamid, count(*) AS gross FROM live
  WHERE attacker_steamid <> 0 GROUP BY ALL
), team AS (
  SELECT demo_name, attacker_steamid AS steamid, count(*) AS kill_teammates FROM sided
  WHERE attacker_steamid <> 0 AND attacker_side = player_side GROUP BY ALL
), hs AS (
  SELECT demo_name, attacker_steamid AS steamid, count(*) AS headshot_kills FROM live
  WHERE attacker_steamid <> 0 AND headshot GROUP BY ALL
), dth AS (
  SELECT demo_name, player_steamid AS steamid, count(*) AS death FROM live
  WHERE player_steamid IS NOT NULL GROUP BY ALL
), hsd AS (
  SELECT demo_name, player_steamid AS steamid, count(*) AS headshot_deaths FROM live
  WHERE player_steamid IS NOT NULL AND headshot AND attacker_steamid IS DISTINCT FROM 0 GROUP BY ALL
), ast AS (
  SELECT e.demo_name, e.steamid, count(*) AS assist FROM live l
  JOIN entries e ON e.demo_name = l.demo_name AND e.user_id = l.assister
  WHERE l.assister <> 0 GROUP BY ALL
)
SELECT r.demo_name, r.steamid, r.name, r.user_id,
  CASE WHEN g.gross IS NOT NULL THEN coalesce(t.kill_teammates, 0) END::BIGINT AS kill_teammates,
  CASE WHEN g.gross IS NOT NULL THEN coalesce(h.headshot_kills, 0) END::BIGINT AS headshot_kills,
  (g.gross - 2 * coalesce(t.kill_teammates, 0))::BIGINT AS kills,
  d.death::BIGINT AS death,
  CASE WHEN d.death IS NOT NULL THEN coalesce(x.headshot_deaths, 0) END::BIGINT AS headshot_deaths,
  a.assist::BIGINT AS assist
FROM roster r
LEFT JOIN gross g USING (demo_name, steamid)
LEFT JOIN team t USING (demo_name, steamid)
LEFT JOIN hs h USING (demo_name, steamid)
LEFT JOIN dth d USING (demo_name, steamid)
LEFT JOIN hsd x USING (demo_name, steamid)
LEFT JOIN ast a USING (demo_name, steamid)

), c AS (
  SELECT steamid, count(*)::BIGINT AS matches, coalesce(sum(kills), 0)::BIGINT AS kills, coalesce(sum(death), 0)::BIGINT AS death,
    CASE WHEN coalesce(sum(death), 0) <> 0 THEN coalesce(sum(kills), 0) / sum(death) END AS kd
  FROM board WHERE steamid <> 0 GROUP BY steamid
)
SELECT CAST(row_number() OVER (ORDER BY kills DESC, steamid) AS INTEGER) AS place, steamid, kills, death, matches, kd
FROM c ORDER BY kills DESC, steamid LIMIT 100
