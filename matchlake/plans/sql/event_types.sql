-- Event types per demo in order of first appearance.
WITH t AS (
  SELECT demo_name, event_name, min(seq) AS first_seq, count(DISTINCT seq)::BIGINT AS records FROM game_events GROUP BY ALL
)
SELECT demo_name, event_name, first_seq, CAST(row_number() OVER (PARTITION BY demo_name ORDER BY first_seq) AS INTEGER) AS appearance, records FROM t
