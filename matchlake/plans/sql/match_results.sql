-- Rounds won by each roster label, by majority of the winning players' labels.
WITH j AS (
  SELECT demo_name, seq, event_name, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM (
    SELECT demo_name, seq, event_name, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs FROM game_events
    WHERE event_name IN ('player_death', 'player_hurt', 'player_spawn', 'round_end') GROUP BY ALL)
), starts AS (
  SELECT demo_name, min(tick) AS start_tick FROM game_events WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
), all_rounds AS (
  SELECT demo_name, tick AS hi, CASE WHEN json_type(j, '$.winner') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.winner') AS INTEGER) END AS winner,
    CAST(row_number() OVER (PARTITION BY demo_name ORDER BY tick ASC NULLS LAST, seq) AS INTEGER) AS round_no,
    lag(tick) OVER (PARTITION BY demo_name ORDER BY tick ASC NULLS LAST, seq) AS lo
  FROM j WHERE event_name = 'round_end'
), live_rounds AS (
  SELECT r.*, start_tick FROM all_rounds r JOIN starts USING (demo_name) WHERE hi > start_tick
), rec AS (
  SELECT demo_name, round_no, event_name, tick, seq, tick > start_tick AS live, CASE WHEN json_type(j, '$.attacker_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.attacker_steamid') AS BIGINT) END AS attacker_steamid,
    CASE WHEN json_type(j, '$.player_steamid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.player_steamid') AS BIGINT) END AS player_steamid, CASE WHEN json_type(j, '$.teamnum') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.teamnum') AS INTEGER) END AS teamnum, CASE WHEN json_type(j, '$.dmg_health') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.dmg_health') AS INTEGER) END AS dmg_health
  FROM j JOIN live_rounds r USING (demo_name) WHERE event_name <> 'round_end' AND (lo IS NULL OR tick > lo) AND tick <= hi
), sides AS (
  SELECT demo_name, round_no, player_steamid AS steamid, arg_max(teamnum, (tick, seq)) AS side, max((tick, seq)) AS spawn
  FROM rec WHERE event_name = 'player_spawn' AND teamnum IN (2, 3) AND player_steamid <> 0 GROUP BY ALL
), against AS (
  SELECT a.demo_name, a.round_no, a.steamid, count(*) FILTER (event_name = 'player_death') AS kills,
    sum(CASE WHEN dmg_health > 100 THEN 100 ELSE dmg_health END) FILTER (event_name = 'player_hurt') AS damage
  FROM rec r JOIN sides a ON (a.demo_name, a.round_no, a.steamid) = (r.demo_name, r.round_no, r.attacker_steamid)
  LEFT JOIN sides v ON (v.demo_name, v.round_no, v.steamid) = (r.demo_name, r.round_no, r.player_steamid)
  WHERE r.live AND event_name <> 'player_spawn' AND r.player_steamid IS DISTINCT FROM a.steamid AND v.side IS DISTINCT FROM a.side GROUP BY ALL
), played AS (
  SELECT s.demo_name, s.round_no, s.steamid, s.side, CASE WHEN winner IN (2, 3) THEN winner = side END AS won,
    coalesce(kills, 0)::BIGINT AS kills, coalesce(damage, 0)::BIGINT AS damage,
    EXISTS (FROM rec r WHERE r.event_name = 'player_death' AND r.live AND r.demo_name = s.demo_name AND r.round_no = s.round_no
            AND r.player_steamid = s.steamid AND (r.tick, r.seq) > s.spawn) AS died
  FROM sides s JOIN live_rounds USING (demo_name, round_no) LEFT JOIN against USING (demo_name, round_no, steamid)
), labels AS (
  SELECT demo_name, steamid, arg_min(starting_side, user_id) AS label
  FROM players WHERE steamid <> 0 GROUP BY ALL
), votes AS (
  SELECT demo_name, round_no, count(*) FILTER (label = 'CT') AS ct, count(*) FILTER (label = 'T') AS t
  FROM played JOIN labels USING (demo_name, steamid) WHERE won GROUP BY ALL
), totals AS (
  SELECT demo_name, count(*) FILTER (ct > t) AS ct_team_rounds, count(*) FILTER (t > ct) AS t_team_rounds, count(*) AS n
  FROM live_rounds LEFT JOIN votes USING (demo_name, round_no) GROUP BY ALL
)
SELECT demo_name, ct_team_rounds, t_team_rounds, n - ct_team_rounds - t_team_rounds AS other_rounds,
  CASE WHEN ct_team_rounds > t_team_rounds THEN 'CT' WHEN t_team_rounds > ct_team_rounds THEN 'T' WHEN ct_team_rounds > 0 THEN 'draw' END AS winner
FROM totals
