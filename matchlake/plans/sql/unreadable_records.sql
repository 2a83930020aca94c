-- Rows whose payload is missing or not one JSON object, one row per (demo_name, seq, ingested_at).
WITH t AS (
  SELECT *, CASE WHEN attrs IS NOT NULL AND json_valid(attrs) THEN json_type(attrs) END AS jt FROM game_events
)
SELECT demo_name, seq, ingested_at, any_value(event_name) AS event_name, any_value(attrs) AS attrs
FROM t WHERE jt IS NULL OR jt <> 'OBJECT'
GROUP BY demo_name, seq, ingested_at
