-- One report per started demo: ids, map, date, both half scores and the scoreboard, nested.
-- CRC-32 (zlib) is computed bit by bit with list_reduce: each byte, then seven zero steps.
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

), halves AS (
WITH rec AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'round_end' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), rounds AS (
  SELECT demo_name, seq, tick, CASE WHEN json_type(j, '$.winner') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.winner') AS INTEGER) END AS winner, CASE WHEN json_type(j, '$.reason') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.reason') AS INTEGER) END AS reason, CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS message,
    CAST(row_number() OVER (PARTITION BY demo_name ORDER BY tick ASC NULLS LAST, seq) AS INTEGER) AS round_no
  FROM j
), h AS (
  SELECT *, CASE WHEN round_no <= 15 THEN 'first' ELSE 'second' END AS half FROM rounds
)
SELECT demo_name, half, winner,
  CASE WHEN half = 'first' AND winner = 3 THEN 'ct' WHEN half = 'first' AND winner = 2 THEN 't'
       WHEN half = 'second' AND winner = 2 THEN 'ct' WHEN half = 'second' AND winner = 3 THEN 't' END AS winner_starting_side,
  count(*)::BIGINT AS rounds
FROM h WHERE winner IS NOT NULL GROUP BY demo_name, half, winner

), manifest AS (
WITH dem AS (SELECT * FROM demo_files WHERE suffix(path, '.dem')), crc_bytes AS (
  SELECT *, flatten(list_transform(list_transform(range(octet_length(content)), lambda i: ('0x' || substr(hex(content), 2 * i + 1, 2))::BIGINT), lambda x: [x, 0, 0, 0, 0, 0, 0, 0])) AS bits FROM dem
), crc AS (
  SELECT * EXCLUDE (bits), printf('%08x', xor(list_reduce(bits, lambda s, x: xor(xor(s, x) >> 1, (xor(s, x) & 1) * 3988292384),
         4294967295::BIGINT), 4294967295::BIGINT)) AS match_id FROM crc_bytes
), named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS file_name, path[-17:-8] AS raw FROM crc
)
SELECT path, file_name, CASE WHEN suffix(file_name, '.dem') THEN file_name[1:-5] ELSE file_name END AS stem,
  match_id, sha256(content) AS sha256, length, modification_time, raw AS match_date_raw,
  CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(raw, '%Y-%m-%d') AS DATE) END AS match_date
FROM named

), ids AS (
  SELECT file_name AS demo_name, arg_min(match_id, path) AS match_id, arg_min(match_date, path) AS match_date
  FROM manifest GROUP BY file_name
), starts AS (
  SELECT DISTINCT demo_name FROM game_events WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL
), maps AS (
  SELECT demo_name, any_value(map_name) AS match_map FROM match_headers GROUP BY demo_name
), h AS (
  SELECT demo_name, half,
    list({'winner_starting_side': winner_starting_side, 'rounds': rounds} ORDER BY winner) AS s
  FROM halves GROUP BY demo_name, half
), d AS (
  SELECT demo_name, list({'steamid': steamid, 'name': name, 'user_id': user_id, 'kill_teammates': kill_teammates,
    'headshot_kills': headshot_kills, 'kills': kills, 'death': death, 'headshot_deaths': headshot_deaths,
    'assist': assist} ORDER BY steamid) AS data
  FROM board GROUP BY demo_name
)
SELECT i.match_id, s.demo_name, m.match_map, i.match_date,
  coalesce(f.s, []) AS score_first_half, coalesce(x.s, []) AS score_second_half, coalesce(d.data, []) AS data
FROM starts s LEFT JOIN ids i USING (demo_name) LEFT JOIN maps m USING (demo_name)
LEFT JOIN h f ON f.demo_name = s.demo_name AND f.half = 'first'
LEFT JOIN h x ON x.demo_name = s.demo_name AND x.half = 'second'
LEFT JOIN d ON d.demo_name = s.demo_name
