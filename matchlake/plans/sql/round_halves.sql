-- Round number and half of every round-end record.
WITH rec AS (
  SELECT demo_name, seq, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name = 'round_end' GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
)
SELECT demo_name, seq, tick, CAST(row_number() OVER (PARTITION BY demo_name ORDER BY tick ASC NULLS LAST, seq) AS INTEGER) AS round_no,
  CASE WHEN row_number() OVER (PARTITION BY demo_name ORDER BY tick ASC NULLS LAST, seq) <= 15 THEN 'first' ELSE 'second' END AS half
FROM j
