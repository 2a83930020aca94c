-- Detonations per map, type and 256-unit grid square.
WITH rec AS (
  SELECT demo_name, seq, arg_min(event_name, ingested_at) AS event_name, arg_min(tick, ingested_at) AS tick, arg_min(attrs, ingested_at) AS attrs
  FROM game_events WHERE event_name IN ('flashbang_detonate', 'hegrenade_detonate', 'smokegrenade_detonate', 'decoy_detonate', 'inferno_startburn') GROUP BY demo_name, seq
), j AS (
  SELECT demo_name, seq, event_name, tick, CASE WHEN json_valid(attrs) AND json_type(attrs) = 'OBJECT' THEN attrs END AS j FROM rec
), g AS (
  SELECT demo_name, event_name, CASE WHEN json_type(j, '$.x') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.x') AS DOUBLE) END AS x, CASE WHEN json_type(j, '$.y') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.y') AS DOUBLE) END AS y FROM j
), maps AS (SELECT DISTINCT demo_name, map_name FROM match_headers WHERE map_name IS NOT NULL)
SELECT m.map_name, g.event_name, CAST(floor(x / 256) AS BIGINT) AS x_bin, CAST(floor(y / 256) AS BIGINT) AS y_bin, count(*)::BIGINT AS n
FROM g JOIN maps m USING (demo_name) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
