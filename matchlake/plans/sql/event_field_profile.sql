-- Per demo, event type and top-level field: records, non-null values, all-null and all-zero flags.
WITH rec AS (
  SELECT demo_name, seq, arg_min(event_name, ingested_at) AS event_name, arg_min(attrs, ingested_at) AS attrs
  FROM game_events GROUP BY demo_name, seq
), good AS (
  SELECT * FROM rec WHERE (CASE WHEN attrs IS NOT NULL AND json_valid(attrs) THEN json_type(attrs) END) = 'OBJECT'
), n AS (
  SELECT demo_name, event_name, count(*)::BIGINT AS n_records FROM good GROUP BY ALL
), kv AS (
  SELECT demo_name, event_name, attrs, unnest(json_keys(attrs)) AS field FROM good
), t AS (
  SELECT demo_name, event_name, field, json_type(attrs, '$."' || field || '"') AS jt,
         json_extract_string(attrs, '$."' || field || '"') AS v FROM kv
), agg AS (
  SELECT demo_name, event_name, field,
    count(*) FILTER (WHERE jt <> 'NULL')::BIGINT AS n_values,
    count(*) FILTER (WHERE (jt IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(v AS DOUBLE) = 0)
                        OR (jt = 'BOOLEAN' AND v = 'false'))::BIGINT AS n_zero
  FROM t GROUP BY ALL
)
SELECT a.demo_name, a.event_name, a.field, n.n_records, a.n_values, a.n_values = 0 AS all_null,
  a.n_zero = n.n_records AS all_zero, a.n_values = 0 OR a.n_zero = n.n_records AS dropped
FROM agg a JOIN n USING (demo_name, event_name)
