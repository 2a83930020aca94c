-- Demos with rows arriving more than 24 hours after their first batch.
WITH f AS (
  SELECT demo_name, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested FROM game_events GROUP BY demo_name
), g AS (
  SELECT e.*, f.first_ingested, f.last_ingested, e.ingested_at > f.first_ingested + INTERVAL 24 HOUR AS late FROM game_events e JOIN f USING (demo_name)
), s AS (
  SELECT demo_name, seq, bool_and(late) AS only_late FROM g GROUP BY ALL
)
SELECT g.demo_name, min(g.first_ingested) AS first_ingested, max(g.last_ingested) AS last_ingested,
  count(*) FILTER (WHERE g.late)::BIGINT AS late_rows,
  (SELECT count(*) FROM s WHERE s.demo_name = g.demo_name AND s.only_late)::BIGINT AS late_seqs
FROM g GROUP BY g.demo_name HAVING count(*) FILTER (WHERE g.late) > 0
