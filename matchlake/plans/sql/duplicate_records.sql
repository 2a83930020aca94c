-- Records delivered in several rows, with version counts.
SELECT demo_name, seq, count(*)::BIGINT AS copies,
  count(DISTINCT (coalesce(event_name, '~null~'), coalesce(CAST(tick AS VARCHAR), '~null~'), coalesce(attrs, '~null~')))::BIGINT AS versions,
  min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM game_events GROUP BY demo_name, seq HAVING count(*) >= 2
