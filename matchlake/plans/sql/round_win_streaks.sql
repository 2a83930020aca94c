-- Maximal runs of consecutive rounds with the same non-null winner.
WITH rec AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'round_end' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), rounds AS (
  SELECT demo_name, seq, tick, CASE WHEN json_type(j, '$.winner') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.winner') AS INTEGER) END AS winner, CASE WHEN json_type(j, '$.reason') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.reason') AS INTEGER) END AS reason, CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS message,
    CAST(row_number() OVER (PARTITION BY demo_name ORDER BY tick ASC NULLS LAST, seq) AS INTEGER) AS round_no
  FROM j
), g AS (
  SELECT *, round_no - row_number() OVER (PARTITION BY demo_name, winner ORDER BY round_no) AS grp FROM rounds WHERE winner IS NOT NULL
)
SELECT demo_name, CAST(min(round_no) AS INTEGER) AS first_round, CAST(max(round_no) AS INTEGER) AS last_round, winner,
  CAST(max(round_no) - min(round_no) + 1 AS INTEGER) AS rounds
FROM g GROUP BY demo_name, winner, grp
