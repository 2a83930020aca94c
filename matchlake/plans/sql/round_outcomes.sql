-- Every round with number, half and whether it ends after the match start.
WITH rec AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'round_end' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), rounds AS (
  SELECT demo_name, seq, tick, CASE WHEN json_type(j, '$.winner') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.winner') AS INTEGER) END AS winner, CASE WHEN json_type(j, '$.reason') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.reason') AS INTEGER) END AS reason, CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS message,
    CAST(row_number() OVER (PARTITION BY demo_name ORDER BY tick ASC NULLS LAST, seq) AS INTEGER) AS round_no
  FROM j
), starts AS (
  SELECT demo_name, min(tick) AS start_tick FROM game_events
  WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
)
SELECT r.demo_name, r.round_no, r.seq, r.tick, r.winner, r.reason, r.message,
  CASE WHEN r.round_no <= 15 THEN 'first' ELSE 'second' END AS half,
  coalesce(r.tick > s.start_tick, false) AS live
FROM rounds r LEFT JOIN starts s USING (demo_name)
