-- Rounds won per half and winner code, labelled with the credited starting side.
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
